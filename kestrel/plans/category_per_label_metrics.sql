-- Precision, recall and F1 of every category found in some second-half set.
WITH views AS (
    SELECT end_user_id AS u, regexp_extract(url, '/list/([^?]*)', 1) AS c, substr(track_time, 1, 10) AS day
    FROM page_views
    WHERE regexp_matches(end_user_id, '\S') AND contains(url, '/list/')
), sets AS (
    SELECT u,
           coalesce(list_distinct(list(c) FILTER (WHERE day <= '2026-03-15')), []) AS p,
           coalesce(list_distinct(list(c) FILTER (WHERE day > '2026-03-15')), []) AS a
    FROM views GROUP BY u
), rows AS (SELECT p, a FROM sets WHERE len(a) > 0),
cats AS (SELECT DISTINCT unnest(a) AS category FROM rows),
counts AS (
    SELECT category,
           count(*) FILTER (WHERE list_contains(p, category) AND list_contains(a, category)) AS tp,
           count(*) FILTER (WHERE list_contains(p, category) AND NOT list_contains(a, category)) AS fp,
           count(*) FILTER (WHERE NOT list_contains(p, category) AND list_contains(a, category)) AS fn
    FROM cats CROSS JOIN rows GROUP BY category
), rates AS (
    SELECT category,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
    FROM counts
)
SELECT category, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM rates
