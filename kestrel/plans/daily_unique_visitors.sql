-- Exact distinct guids per day over valid tracker lines.
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f
    FROM track_log
    WHERE regexp_matches(line, '\S') AND len(string_split(line, chr(9))) > 20
)
SELECT substr(f[18], 1, 10) AS day, count(DISTINCT f[6]) AS uv
FROM fields
GROUP BY 1
