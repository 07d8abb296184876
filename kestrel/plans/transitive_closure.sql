-- Pairs joined by a reporting path of one or more edges.
WITH RECURSIVE edges AS (
    SELECT DISTINCT empno AS src, mgr AS dst FROM employees WHERE mgr IS NOT NULL
), paths(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT p.src, e.dst FROM paths p JOIN edges e ON p.dst = e.src
)
SELECT src, dst FROM paths
