-- The ten referring pages with the most page views, ties by referrer.
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f
    FROM track_log
    WHERE regexp_matches(line, '\S') AND len(string_split(line, chr(9))) > 20
), counts AS (
    SELECT f[3] AS referer, count(*) AS pv
    FROM fields WHERE regexp_matches(f[2], '\S') AND regexp_matches(f[3], '\S')
    GROUP BY f[3]
)
SELECT CAST(row_number() OVER (ORDER BY pv DESC, referer) AS INTEGER) AS rank, referer, pv
FROM counts ORDER BY pv DESC, referer LIMIT 10
