-- Exact-term TF-IDF: tf * ln((N + 1) / (df + 1)).
WITH docs AS (
    SELECT review_id, regexp_split_to_array(regexp_replace(lower(text), '\s+$', ''), '\s') AS tokens
    FROM reviews WHERE text IS NOT NULL
), n AS (SELECT count(*) AS n FROM docs),
terms AS (SELECT review_id, unnest(tokens) AS term FROM docs),
tf AS (SELECT review_id, term, CAST(count(*) AS DOUBLE) AS tf FROM terms GROUP BY review_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.review_id, tf.term, tf.tf, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tf_idf
FROM tf JOIN df ON tf.term = df.term CROSS JOIN n
