-- The ten urls with the most page views, ties by url.
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f
    FROM track_log
    WHERE regexp_matches(line, '\S') AND len(string_split(line, chr(9))) > 20
), counts AS (
    SELECT f[2] AS url, count(*) AS pv FROM fields WHERE regexp_matches(f[2], '\S') GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY pv DESC, url ASC) AS INTEGER) AS rank, url, pv
FROM counts
ORDER BY pv DESC, url ASC
LIMIT 10
