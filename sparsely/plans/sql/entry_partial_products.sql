-- one unsummed product per joined pair of the entry tables
WITH m AS (SELECT i, j, v FROM left_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
     n AS (SELECT i, j, v FROM right_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)
SELECT m.i, n.j, m.v * n.v AS v FROM m JOIN n ON m.j = n.i
