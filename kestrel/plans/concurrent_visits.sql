-- Open visits per minute, counted minute by minute; only minutes in which the number changes.
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f FROM track_log
    WHERE regexp_matches(line, '\S') AND len(string_split(line, chr(9))) > 20
), views AS (
    SELECT f[11] AS session, try_cast(f[18] AS TIMESTAMP) AS seen_at
    FROM fields
    WHERE regexp_matches(f[11], '\S') AND regexp_matches(f[2], '\S')
      AND regexp_full_match(f[18], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_cast(f[18] AS TIMESTAMP) IS NOT NULL
), visits AS (
    SELECT date_trunc('minute', min(seen_at)) AS started, date_trunc('minute', max(seen_at)) AS ended FROM views GROUP BY session
), open_minutes AS (
    SELECT unnest(generate_series(started, ended, INTERVAL 1 MINUTE)) AS minute FROM visits
), counted AS (
    SELECT minute, count(*) AS visits FROM open_minutes GROUP BY minute
    UNION ALL
    SELECT DISTINCT minute + INTERVAL 1 MINUTE, 0 FROM open_minutes
    WHERE minute + INTERVAL 1 MINUTE NOT IN (SELECT minute FROM open_minutes)
), before AS (
    SELECT c.minute, c.visits, coalesce(p.visits, 0) AS previous
    FROM counted c LEFT JOIN counted p ON p.minute = c.minute - INTERVAL 1 MINUTE
)
SELECT minute, visits FROM before WHERE visits <> previous
