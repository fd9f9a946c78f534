-- cells of the landing folder's valid lines times right_lines, without later copies of a file
WITH files AS (
    SELECT path, max(landed_at) AS landed_at, list({'n': line_no, 'line': line} ORDER BY line_no) AS content
    FROM inbox_lines GROUP BY path
), staying AS (
    SELECT path FROM files QUALIFY row_number() OVER (PARTITION BY content ORDER BY landed_at, path) = 1
), stripped AS (
    SELECT path, line_no, line, landed_at,
           CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l
    FROM inbox_lines SEMI JOIN staying USING (path)
), checked AS (
    SELECT *, regexp_full_match(l, '(?s)^[+-]?[0-9]+,[+-]?[0-9]+,[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)(,.*)?$')
              AND TRY_CAST(split_part(l, ',', 1) AS BIGINT) IS NOT NULL
              AND TRY_CAST(split_part(l, ',', 2) AS BIGINT) IS NOT NULL AS valid
    FROM stripped
),
m AS (SELECT CAST(split_part(l, ',', 1) AS BIGINT) AS i, CAST(split_part(l, ',', 2) AS BIGINT) AS j,
             CAST(split_part(l, ',', 3) AS DOUBLE) AS v FROM checked WHERE valid),
rs AS (SELECT CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l FROM right_lines),
n AS (SELECT CAST(split_part(l, ',', 1) AS BIGINT) AS i, CAST(split_part(l, ',', 2) AS BIGINT) AS j,
             CAST(split_part(l, ',', 3) AS DOUBLE) AS v FROM rs)
SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j
