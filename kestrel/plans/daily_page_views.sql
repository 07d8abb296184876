-- Valid tracker lines per day whose url is not blank.
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f
    FROM track_log
    WHERE regexp_matches(line, '\S') AND len(string_split(line, chr(9))) > 20
)
SELECT substr(f[18], 1, 10) AS day, count(*) AS pv
FROM fields
WHERE regexp_matches(f[2], '\S')
GROUP BY 1
