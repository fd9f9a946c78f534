-- the ten columns with the highest values in each row of left_entries times right_entries
WITH cells AS (
    SELECT m.i, n.j, sum(m.v * n.v) AS v FROM left_entries m JOIN right_entries n ON m.j = n.i
    WHERE m.i IS NOT NULL AND m.v IS NOT NULL AND n.j IS NOT NULL AND n.v IS NOT NULL GROUP BY m.i, n.j
), ranked AS (
    SELECT i, row_number() OVER (PARTITION BY i ORDER BY v DESC, j) AS rank, j, v FROM cells WHERE NOT isnan(v)
)
SELECT i, CAST(rank AS INTEGER) AS rank, j, v FROM ranked WHERE rank <= 10
