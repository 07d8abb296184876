-- First fourteen employees by number.
SELECT empno, ename, sal FROM employees ORDER BY empno LIMIT 14
