-- the first 1,000 cells of left_entries x right_entries in row-major order
WITH m AS (SELECT i, j, v FROM left_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
     n AS (SELECT i, j, v FROM right_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
c AS (SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j)
SELECT CAST(row_number() OVER (ORDER BY i, j) AS INTEGER) AS pos, i, j, v FROM c ORDER BY i, j LIMIT 1000
