-- left_entries with repeated coordinates summed
WITH m AS (SELECT i, j, v FROM left_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
     n AS (SELECT i, j, v FROM right_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)
SELECT i, j, sum(v) AS v FROM m GROUP BY i, j
