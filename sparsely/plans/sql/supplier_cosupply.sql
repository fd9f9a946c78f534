-- suppliers by suppliers through shared orders
WITH n AS (SELECT l_orderkey AS i, l_suppkey AS j, CAST(l_quantity AS DOUBLE) AS v FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_quantity IS NOT NULL)
SELECT x.j AS i, y.j AS j, sum(x.v * y.v) AS v FROM n x JOIN n y ON x.i = y.i GROUP BY x.j, y.j
