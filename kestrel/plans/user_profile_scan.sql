-- User records narrowed to four columns.
SELECT user_id, fname, favorite_color, favorite_numbers FROM site_users
