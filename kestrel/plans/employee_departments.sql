-- Employees joined to their department.
SELECT e.empno, e.ename, e.sal, d.dname
FROM employees e JOIN departments d ON e.deptno = d.deptno
