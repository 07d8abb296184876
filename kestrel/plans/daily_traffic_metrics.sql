-- Daily PV rows (days with page views) and UV rows (days with a valid line).
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f
    FROM track_log
    WHERE regexp_matches(line, '\S') AND len(string_split(line, chr(9))) > 20
), parsed AS (
    SELECT substr(f[18], 1, 10) AS day, f[2] AS url, f[6] AS guid FROM fields
), daily AS (
    SELECT day,
           count(*) FILTER (WHERE regexp_matches(url, '\S')) AS pv,
           count(DISTINCT guid) AS uv
    FROM parsed GROUP BY day
)
SELECT day, 'pv' AS metric, pv AS value FROM daily WHERE pv > 0
UNION ALL
SELECT day, 'uv' AS metric, uv AS value FROM daily
