-- Words split on every newline and single space, empty words included.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \n]')) AS word FROM reviews WHERE text IS NOT NULL)
GROUP BY word
