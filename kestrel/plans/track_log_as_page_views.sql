-- Every tracker line as the first seven tab fields; missing fields are null.
WITH fields AS (SELECT string_split(line, chr(9)) AS f FROM track_log)
SELECT f[1] AS track_time, f[2] AS url, f[3] AS session_id, f[4] AS referer,
       f[5] AS ip, f[6] AS end_user_id, f[7] AS city_id
FROM fields
