-- Url sets in at least a fifth of the session baskets (single urls and pairs enumerated, larger sets
-- built level by level).
WITH RECURSIVE baskets AS (
    SELECT session_id, list_sort(list_distinct(list(url))) AS items
    FROM page_views
    WHERE session_id IS NOT NULL AND regexp_matches(url, '\S')
    GROUP BY session_id
), total AS (SELECT count(*) AS b FROM baskets),
threshold AS (SELECT ceil(0.2 * b) AS t FROM total),
single AS (
    SELECT [u] AS items, count(*) AS count
    FROM (SELECT unnest(items) AS u FROM baskets) GROUP BY u
    HAVING count(*) >= (SELECT t FROM threshold)
), levels(items, count) AS (
    SELECT items, count FROM single
    UNION
    SELECT list_append(l.items, s.items[1]) AS items,
           (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(l.items, s.items[1]))) AS count
    FROM levels l JOIN single s ON s.items[1] > l.items[len(l.items)]
    WHERE (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(l.items, s.items[1])))
          >= (SELECT t FROM threshold)
)
SELECT items, count FROM levels
