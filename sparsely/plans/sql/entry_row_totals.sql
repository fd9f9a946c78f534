-- per left row: entries joining a right row, and the total against right-matrix row sums
WITH m AS (SELECT i, j, v FROM left_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
     n AS (SELECT i, j, v FROM right_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
r AS (SELECT i AS k, sum(v) AS rowsum FROM n GROUP BY i)
SELECT m.i, count(*) AS entries, sum(m.v * r.rowsum) AS total FROM m JOIN r ON m.j = r.k GROUP BY m.i
