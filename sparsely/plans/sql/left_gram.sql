-- transpose of left_entries times left_entries
WITH m AS (SELECT i, j, v FROM left_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
     n AS (SELECT i, j, v FROM right_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)
SELECT x.j AS i, y.j AS j, sum(x.v * y.v) AS v FROM m x JOIN m y ON x.i = y.i GROUP BY x.j, y.j
