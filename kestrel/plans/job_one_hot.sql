-- One-hot indicator of the job index, one slot per job.
WITH counts AS (SELECT job, count(*) AS n FROM employees WHERE job IS NOT NULL GROUP BY job),
ranked AS (SELECT job, row_number() OVER (ORDER BY n DESC, job) - 1 AS idx FROM counts)
SELECT e.empno,
       list_transform(range(0, (SELECT count(*) FROM counts)),
                      lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot
FROM employees e JOIN ranked r ON e.job = r.job
