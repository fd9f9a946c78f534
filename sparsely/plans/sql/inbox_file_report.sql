-- per landed file: line counts, landing time, intended day, lateness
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
SELECT path, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT valid) AS invalid,
       timezone('UTC', max(landed_at)) AS landed_at,
       CAST(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day,
       CAST(timezone('UTC', max(landed_at)) AS DATE) > CAST(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS late
FROM checked GROUP BY path
