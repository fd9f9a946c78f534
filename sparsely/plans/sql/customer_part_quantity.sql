-- customers by parts: quantities over orders of each customer
WITH o AS (SELECT o_custkey, o_orderkey FROM orders WHERE o_custkey IS NOT NULL AND o_orderkey IS NOT NULL),
     l AS (SELECT l_orderkey, l_partkey, l_quantity FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL)
SELECT o.o_custkey AS i, l.l_partkey AS j, sum(1.0 * CAST(l.l_quantity AS DOUBLE)) AS v
FROM o JOIN l ON o.o_orderkey = l.l_orderkey GROUP BY o.o_custkey, l.l_partkey
