SELECT DISTINCT number
FROM (SELECT unnest(favorite_numbers) AS number FROM site_users)
WHERE number IS NOT NULL
