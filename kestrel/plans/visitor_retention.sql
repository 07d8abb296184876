-- New visitors of each week and how many of them have a line in each later week.
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f FROM track_log
    WHERE regexp_matches(line, '\S') AND len(string_split(line, chr(9))) > 20
), seen AS (
    SELECT DISTINCT f[6] AS guid, CAST(date_trunc('week', try_cast(substr(f[18], 1, 10) AS DATE)) AS DATE) AS week
    FROM fields
    WHERE regexp_matches(f[6], '\S') AND regexp_full_match(substr(f[18], 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(substr(f[18], 1, 10) AS DATE) IS NOT NULL
), dated AS (
    SELECT guid, week, min(week) OVER (PARTITION BY guid) AS first_week FROM seen
)
SELECT first_week, CAST((week - first_week) / 7 AS INT) AS weeks_later, count(*) AS visitors,
       count(*) / (SELECT count(DISTINCT guid) FROM dated d WHERE d.first_week = dated.first_week) AS share
FROM dated GROUP BY first_week, week
