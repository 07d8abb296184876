-- Error measures of the per-product mean-rating predictor.
WITH rows AS (SELECT product_id, rating AS y FROM ratings WHERE rating IS NOT NULL),
means AS (SELECT product_id, avg(y) AS p FROM rows GROUP BY product_id),
scored AS (SELECT r.y, m.p FROM rows r JOIN means m ON r.product_id = m.product_id),
overall AS (SELECT avg(y) AS m FROM scored)
SELECT avg((y - p) * (y - p)) AS mse,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p)) AS mae,
       1 - sum((y - p) * (y - p)) / sum((y - o.m) * (y - o.m)) AS r2,
       avg((p - o.m) * (p - o.m)) AS explained_variance
FROM scored CROSS JOIN overall o
