-- The ten sessions with the most page-view records; null sessions form one group.
SELECT session_id, count(*) AS total
FROM page_views
GROUP BY session_id
ORDER BY total DESC, session_id ASC NULLS LAST
LIMIT 10
