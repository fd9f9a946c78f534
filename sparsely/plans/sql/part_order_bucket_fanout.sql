-- parts by order buckets (orderkey % 10) through shared suppliers
WITH m AS (SELECT l_partkey AS i, l_suppkey AS j, CAST(l_quantity AS DOUBLE) AS v FROM lineitem
           WHERE l_partkey IS NOT NULL AND l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_quantity IS NOT NULL),
     n AS (SELECT l_suppkey AS i, l_orderkey % 10 AS j, CAST(l_quantity AS DOUBLE) AS v FROM lineitem
           WHERE l_partkey IS NOT NULL AND l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_quantity IS NOT NULL)
SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j
