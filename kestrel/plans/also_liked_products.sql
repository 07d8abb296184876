-- The ten products that share the most users with each product.
WITH likes AS (
    SELECT DISTINCT user_id, product_id FROM ratings WHERE rating > 2.5
), pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS common
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY common DESC, other_id) AS rank, other_id, common,
       common / (SELECT count(*) FROM likes l WHERE l.product_id = pairs.product_id) AS share
FROM pairs QUALIFY rank <= 10
