-- left_lines parsed into entries: one row per line (every line is valid)
WITH stripped AS (
    SELECT path, line_no, line,
           CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l
    FROM left_lines
), m AS (
    SELECT path, line_no,
           CAST(split_part(l, ',', 1) AS BIGINT) AS i,
           CAST(split_part(l, ',', 2) AS BIGINT) AS j,
           CAST(split_part(l, ',', 3) AS DOUBLE) AS v
    FROM stripped
)
SELECT i, j, v FROM m
