-- Page views with their user's name at that moment: the latest earlier update, or else the user table.
WITH updates AS (
    SELECT CAST(user_id AS VARCHAR) AS user_key, updated_at,
           arg_max({'fname': fname, 'lname': lname}, update_id) AS name
    FROM user_updates GROUP BY user_id, updated_at
), views AS (
    SELECT *, CASE WHEN regexp_full_match(track_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_cast(track_time AS TIMESTAMP) END AS viewed_at
    FROM page_views
)
SELECT track_time, url, session_id, end_user_id,
       CASE WHEN viewed_at IS NULL THEN NULL WHEN name IS NOT NULL THEN name.fname ELSE u.fname END AS fname,
       CASE WHEN viewed_at IS NULL THEN NULL WHEN name IS NOT NULL THEN name.lname ELSE u.lname END AS lname
FROM views
ASOF LEFT JOIN updates ON user_key = end_user_id AND viewed_at >= updated_at
LEFT JOIN site_users u ON CAST(u.user_id AS VARCHAR) = end_user_id
