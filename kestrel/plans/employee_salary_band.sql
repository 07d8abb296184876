-- Employees with a salary between 2000 and 3000 inclusive.
SELECT empno, ename, sal FROM employees WHERE sal BETWEEN 2000.0 AND 3000.0
