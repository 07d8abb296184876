WITH names AS (
    SELECT update_id, user_id, updated_at, 'fname' AS qualifier, fname AS value FROM user_updates
    UNION ALL
    SELECT update_id, user_id, updated_at, 'lname' AS qualifier, lname AS value FROM user_updates
),
both_kinds AS (
    SELECT row_key, family, qualifier, version, NULL AS update_id, value FROM cells
    UNION ALL
    SELECT
        'user:' || CASE WHEN user_id < 0 THEN '-' ELSE '' END
            || repeat('0', greatest(0, 14 - length(ltrim(CAST(user_id AS VARCHAR), '-'))))
            || ltrim(CAST(user_id AS VARCHAR), '-'),
        'info', qualifier, epoch_ms(updated_at), update_id, value
    FROM names
    WHERE value IS NOT NULL
)
SELECT row_key, family, qualifier, version, value
FROM both_kinds
QUALIFY row_number() OVER (
    PARTITION BY row_key, family, qualifier
    ORDER BY version DESC NULLS LAST, update_id DESC NULLS LAST, value DESC NULLS LAST
) = 1
