-- profile of the two entry tables
SELECT 'left_entries' AS matrix, count(*) AS rows,
       count(*) FILTER (WHERE i IS NULL OR j IS NULL OR v IS NULL) AS null_rows,
       count(*) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL) AS entries,
       (SELECT count(*) FROM (SELECT DISTINCT i, j FROM left_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)) AS cells,
       count(*) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT i, j FROM left_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)) AS repeated,
       count(*) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v = 0) AS zeros,
       count(*) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL AND (isnan(v) OR isinf(v))) AS nonfinite,
       count(DISTINCT i) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL) AS distinct_rows,
       count(DISTINCT j) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL) AS distinct_cols,
       min(i) FILTER (WHERE j IS NOT NULL AND v IS NOT NULL) AS min_i, max(i) FILTER (WHERE j IS NOT NULL AND v IS NOT NULL) AS max_i,
       min(j) FILTER (WHERE i IS NOT NULL AND v IS NOT NULL) AS min_j, max(j) FILTER (WHERE i IS NOT NULL AND v IS NOT NULL) AS max_j
FROM left_entries
UNION ALL
SELECT 'right_entries', count(*),
       count(*) FILTER (WHERE i IS NULL OR j IS NULL OR v IS NULL),
       count(*) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
       (SELECT count(*) FROM (SELECT DISTINCT i, j FROM right_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)),
       count(*) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT i, j FROM right_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)),
       count(*) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v = 0),
       count(*) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL AND (isnan(v) OR isinf(v))),
       count(DISTINCT i) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
       count(DISTINCT j) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
       min(i) FILTER (WHERE j IS NOT NULL AND v IS NOT NULL), max(i) FILTER (WHERE j IS NOT NULL AND v IS NOT NULL),
       min(j) FILTER (WHERE i IS NOT NULL AND v IS NOT NULL), max(j) FILTER (WHERE i IS NOT NULL AND v IS NOT NULL)
FROM right_entries
