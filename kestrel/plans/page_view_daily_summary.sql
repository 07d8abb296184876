-- Page-view records, distinct sessions and distinct logged-in visitors per day.
SELECT substr(track_time, 1, 10) AS day,
       count(*) AS views,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT end_user_id) FILTER (WHERE regexp_matches(end_user_id, '\S')) AS visitors
FROM page_views
WHERE track_time IS NOT NULL
GROUP BY 1
