-- Total and annual pay per employee.
SELECT empno, sal, comm, sal + comm AS total_pay, sal * 12 AS annual_sal FROM employees
