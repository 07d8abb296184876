-- Salary bucket by split points 1000, 2000, 3000 and 5000.
SELECT empno, sal,
       CAST(CASE WHEN sal < 1000 THEN 0 WHEN sal < 2000 THEN 1 WHEN sal < 3000 THEN 2
                 WHEN sal < 5000 THEN 3 ELSE 4 END AS INTEGER) AS bucket
FROM employees
WHERE sal IS NOT NULL
