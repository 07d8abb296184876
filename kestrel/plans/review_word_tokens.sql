-- Lower-cased text split at every character that is not an ASCII letter, digit or underscore.
SELECT review_id,
       list_filter(regexp_split_to_array(lower(text), '[^a-zA-Z0-9_]'), lambda x: x <> '') AS tokens
FROM reviews WHERE text IS NOT NULL
