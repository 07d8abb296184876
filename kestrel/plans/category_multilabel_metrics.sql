-- Multi-label measures of each user's first-half categories against second-half ones.
WITH views AS (
    SELECT end_user_id AS u, regexp_extract(url, '/list/([^?]*)', 1) AS c, substr(track_time, 1, 10) AS day
    FROM page_views
    WHERE regexp_matches(end_user_id, '\S') AND contains(url, '/list/')
), sets AS (
    SELECT u,
           coalesce(list_distinct(list(c) FILTER (WHERE day <= '2026-03-15')), []) AS p,
           coalesce(list_distinct(list(c) FILTER (WHERE day > '2026-03-15')), []) AS a
    FROM views GROUP BY u
), rows AS (
    SELECT len(p) AS np, len(a) AS na, len(list_intersect(p, a)) AS ni,
           len(list_distinct(list_concat(p, a))) AS nu,
           list_sort(p) = list_sort(a) AS same
    FROM sets WHERE len(a) > 0
), labels AS (
    SELECT count(DISTINCT c) AS l FROM (SELECT unnest(a) AS c FROM sets WHERE len(a) > 0)
)
SELECT avg(CASE WHEN np = 0 THEN 0.0 ELSE ni / np END) AS precision,
       avg(ni / na) AS recall,
       avg(2.0 * ni / (np + na)) AS f1,
       avg(ni / nu) AS accuracy,
       sum(ni) / sum(np) AS micro_precision,
       sum(ni) / sum(na) AS micro_recall,
       2.0 * sum(ni) / (sum(np) + sum(na)) AS micro_f1,
       sum(np + na - 2 * ni) / (count(*) * max(labels.l)) AS hamming_loss,
       avg(CASE WHEN same THEN 1.0 ELSE 0.0 END) AS subset_accuracy
FROM rows CROSS JOIN labels
