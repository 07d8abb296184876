-- One row per session with its span, views, distinct pages and orders, first and last page.
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f FROM track_log
    WHERE regexp_matches(line, '\S') AND len(string_split(line, chr(9))) > 20
), views AS (
    SELECT f[11] AS session, f[2] AS url, f[17] AS order_code, try_cast(f[18] AS TIMESTAMP) AS seen_at
    FROM fields
    WHERE regexp_matches(f[11], '\S') AND regexp_matches(f[2], '\S')
      AND regexp_full_match(f[18], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_cast(f[18] AS TIMESTAMP) IS NOT NULL
), spans AS (
    SELECT session, min(seen_at) AS started, max(seen_at) AS ended, count(*) AS views, count(DISTINCT url) AS pages,
           count(DISTINCT order_code) FILTER (WHERE regexp_matches(order_code, '\S')) AS orders
    FROM views GROUP BY session
)
SELECT session, started, ended, date_diff('second', started, ended) AS seconds, s.views, pages,
       (SELECT min(url) FROM views v WHERE v.session = s.session AND v.seen_at = s.started) AS entry_url,
       (SELECT max(url) FROM views v WHERE v.session = s.session AND v.seen_at = s.ended) AS exit_url,
       orders
FROM spans s
