-- Job index by descending frequency, ties by job.
WITH counts AS (SELECT job, count(*) AS n FROM employees WHERE job IS NOT NULL GROUP BY job),
ranked AS (SELECT job, CAST(row_number() OVER (ORDER BY n DESC, job) - 1 AS DOUBLE) AS job_index FROM counts)
SELECT e.empno, e.job, r.job_index FROM employees e JOIN ranked r ON e.job = r.job
