-- every line of the landing folder failing the entry grammar
WITH stripped AS (
    SELECT path, line_no, line, landed_at,
           CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l
    FROM inbox_lines
), checked AS (
    SELECT *, regexp_full_match(l, '(?s)^[+-]?[0-9]+,[+-]?[0-9]+,[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)(,.*)?$')
              AND TRY_CAST(split_part(l, ',', 1) AS BIGINT) IS NOT NULL
              AND TRY_CAST(split_part(l, ',', 2) AS BIGINT) IS NOT NULL AS valid
    FROM stripped
)
SELECT path, line_no, line FROM checked WHERE NOT valid
