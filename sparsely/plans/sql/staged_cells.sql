-- staged_products summed by cell
SELECT i, j, sum(v) AS v FROM staged_products GROUP BY i, j
