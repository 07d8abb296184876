-- Count, mean, sample standard deviation, minimum and maximum of salary and commission.
SELECT 'sal' AS "column", count(sal) AS count, avg(sal) AS mean, stddev_samp(sal) AS stddev,
       min(sal) AS min, max(sal) AS max
FROM employees
UNION ALL
SELECT 'comm', count(comm), avg(comm), stddev_samp(comm), min(comm), max(comm)
FROM employees
