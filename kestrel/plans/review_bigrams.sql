-- Consecutive token pairs joined by one space.
WITH t AS (
    SELECT review_id, regexp_split_to_array(regexp_replace(lower(text), '\s+$', ''), '\s') AS tokens
    FROM reviews WHERE text IS NOT NULL
)
SELECT review_id,
       CAST(list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS VARCHAR[]) AS bigrams
FROM t
