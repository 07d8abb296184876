-- Lower-cased text split at every white-space character, trailing empty pieces dropped.
SELECT review_id, regexp_split_to_array(regexp_replace(lower(text), '\s+$', ''), '\s') AS tokens
FROM reviews WHERE text IS NOT NULL
