-- total weight of two-step paths
WITH a AS (SELECT i, j, v FROM link_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)
SELECT x.i, y.j, sum(x.v * y.v) AS v FROM a x JOIN a y ON x.j = y.i GROUP BY x.i, y.j
