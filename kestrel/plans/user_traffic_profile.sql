-- Page views and active days per registered user from valid tracker lines.
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f
    FROM track_log
    WHERE regexp_matches(line, '\S') AND len(string_split(line, chr(9))) > 20
), parsed AS (
    SELECT substr(f[18], 1, 10) AS day, f[2] AS url, TRY_CAST(f[19] AS BIGINT) AS user_id
    FROM fields
    WHERE regexp_matches(f[19], '^[+-]?[0-9]+$')
)
SELECT u.user_id, u.fname, u.lname,
       count(*) FILTER (WHERE regexp_matches(p.url, '\S')) AS pv,
       count(DISTINCT p.day) AS days
FROM parsed p JOIN site_users u ON p.user_id = u.user_id
GROUP BY u.user_id, u.fname, u.lname
