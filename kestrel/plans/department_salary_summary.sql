-- Head count and salary statistics per department with joined employees.
SELECT d.deptno, d.dname, count(*) AS headcount, avg(e.sal) AS avg_sal, max(e.sal) AS max_sal
FROM employees e JOIN departments d ON e.deptno = d.deptno
GROUP BY d.deptno, d.dname
