-- Every favourite number with its position in ascending order.
WITH numbers AS (SELECT unnest(favorite_numbers) AS number FROM site_users)
SELECT row_number() OVER (ORDER BY number) AS pos, number FROM numbers WHERE number IS NOT NULL
