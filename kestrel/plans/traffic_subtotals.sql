-- Page views and distinct sessions for each subset of day, city and url.
SELECT grouping(day) = 0 AS by_day, grouping(city_id) = 0 AS by_city, grouping(url) = 0 AS by_url,
       day, city_id, url, count(*) AS views, count(DISTINCT session_id) AS sessions
FROM (SELECT substr(track_time, 1, 10) AS day, city_id, url, session_id FROM page_views)
GROUP BY CUBE (day, city_id, url)
