-- per landing date and cell that it touches: the stored product's value before and after
WITH stripped AS (
    SELECT path, line_no, line, landed_at,
           CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l
    FROM inbox_lines
), checked AS (
    SELECT *, regexp_full_match(l, '(?s)^[+-]?[0-9]+,[+-]?[0-9]+,[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)(,.*)?$')
              AND TRY_CAST(split_part(l, ',', 1) AS BIGINT) IS NOT NULL
              AND TRY_CAST(split_part(l, ',', 2) AS BIGINT) IS NOT NULL AS valid
    FROM stripped
),
m AS (SELECT CAST(landed_at AS TIMESTAMP)::DATE AS day, CAST(split_part(l, ',', 1) AS BIGINT) AS i, CAST(split_part(l, ',', 2) AS BIGINT) AS j,
             CAST(split_part(l, ',', 3) AS DOUBLE) AS v FROM checked WHERE valid),
rs AS (SELECT CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l FROM right_lines),
n AS (SELECT CAST(split_part(l, ',', 1) AS BIGINT) AS i, CAST(split_part(l, ',', 2) AS BIGINT) AS j,
             CAST(split_part(l, ',', 3) AS DOUBLE) AS v FROM rs)
, days AS (SELECT m.day, m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY m.day, m.i, n.j),
sums AS (SELECT day AS landing_date, i, j, sum(v) OVER (PARTITION BY i, j ORDER BY day) AS after FROM days)
SELECT landing_date, i, j, lag(after) OVER (PARTITION BY i, j ORDER BY landing_date) AS before, after FROM sums
