-- Precision, average precision and discounted gain of the ten best sellers, averaged over users.
WITH likes AS (
    SELECT DISTINCT user_id, product_id, rated_at < TIMESTAMP '2026-03-16 00:00:00' AS early FROM ratings WHERE rating > 2.5
), sellers AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
    FROM likes WHERE early GROUP BY product_id QUALIFY place <= 10
), later AS (
    SELECT user_id, count(*) AS size FROM likes WHERE NOT early GROUP BY user_id
), hits AS (
    SELECT user_id, place, row_number() OVER (PARTITION BY user_id ORDER BY place) AS nth
    FROM likes JOIN sellers USING (product_id) WHERE NOT early
), measured AS (
    SELECT l.user_id,
           count(*) FILTER (WHERE place <= 1) / 1 AS p1,
           count(*) FILTER (WHERE place <= 3) / 3 AS p3,
           count(*) FILTER (WHERE place <= 5) / 5 AS p5,
           coalesce(sum(nth / place), 0) / any_value(size) AS ap,
           coalesce(sum(1 / log2(place + 1)), 0)
             / list_sum(list_transform(range(1, least(any_value(size), 10) + 1), lambda i: 1 / log2(i + 1))) AS gain
    FROM later l LEFT JOIN hits h ON h.user_id = l.user_id
    GROUP BY l.user_id
)
SELECT count(*) AS users, coalesce(avg(p1), 0) AS precision_1, coalesce(avg(p3), 0) AS precision_3, coalesce(avg(p5), 0) AS precision_5,
       coalesce(avg(ap), 0) AS map, coalesce(avg(gain), 0) AS ndcg
FROM measured
