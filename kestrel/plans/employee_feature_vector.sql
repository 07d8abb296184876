-- Salary, commission and department number as one feature list.
SELECT empno, [sal, comm, CAST(deptno AS DOUBLE)] AS features
FROM employees
WHERE sal IS NOT NULL AND comm IS NOT NULL AND deptno IS NOT NULL
