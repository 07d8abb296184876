-- The three most frequent words, ties by word.
WITH counts AS (
    SELECT word, count(*) AS count
    FROM (SELECT unnest(regexp_split_to_array(text, '[ \n]')) AS word FROM reviews WHERE text IS NOT NULL)
    GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 3
