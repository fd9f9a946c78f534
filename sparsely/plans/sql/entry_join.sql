-- every pair of left and right entries sharing an inner index
WITH m AS (SELECT i, j, v FROM left_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
     n AS (SELECT i, j, v FROM right_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)
SELECT m.j AS k, m.i, n.j, m.v AS mv, n.v AS nv FROM m JOIN n ON m.j = n.i
