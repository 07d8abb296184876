-- Users with their winning name update applied; unknown users inserted.
WITH wins AS (
    SELECT user_id, fname, lname
    FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT coalesce(u.user_id, w.user_id) AS user_id,
       CASE WHEN w.user_id IS NOT NULL THEN w.fname ELSE u.fname END AS fname,
       CASE WHEN w.user_id IS NOT NULL THEN w.lname ELSE u.lname END AS lname,
       u.favorite_color, u.favorite_numbers, u.created_at
FROM site_users u FULL OUTER JOIN wins w ON u.user_id = w.user_id
