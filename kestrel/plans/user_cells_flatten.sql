-- One typed row per user row key from the newest cells.
WITH latest AS (
    SELECT row_key, family, qualifier, value
    FROM cells
    QUALIFY row_number() OVER (
        PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC NULLS LAST) = 1
)
SELECT row_key,
       TRY_CAST(nullif(regexp_extract(row_key, '^user:([0-9]+)$', 1), '') AS BIGINT) AS user_id,
       max(value) FILTER (WHERE family = 'info' AND qualifier = 'fname') AS fname,
       max(value) FILTER (WHERE family = 'info' AND qualifier = 'lname') AS lname,
       max(value) FILTER (WHERE family = 'info' AND qualifier = 'color') AS color,
       TRY_CAST(max(value) FILTER (WHERE family = 'stats' AND qualifier = 'visits' AND regexp_matches(value, '^[+-]?[0-9]+$')) AS BIGINT) AS visits,
       TRY_CAST(max(value) FILTER (WHERE family = 'stats' AND qualifier = 'orders' AND regexp_matches(value, '^[+-]?[0-9]+$')) AS BIGINT) AS orders
FROM latest
GROUP BY row_key
