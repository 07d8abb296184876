-- Label sal; features: job indicators without the last category, then deptno.
WITH counts AS (SELECT job, count(*) AS n FROM employees WHERE job IS NOT NULL GROUP BY job),
ranked AS (SELECT job, row_number() OVER (ORDER BY n DESC, job) - 1 AS idx FROM counts)
SELECT e.empno, e.sal AS label,
       list_concat(
           list_transform(range(0, (SELECT count(*) FROM counts) - 1),
                          lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END::DOUBLE),
           [CAST(e.deptno AS DOUBLE)]) AS features
FROM employees e JOIN ranked r ON e.job = r.job
WHERE e.sal IS NOT NULL AND e.deptno IS NOT NULL
