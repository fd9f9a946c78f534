-- per inner index of left_lines x right_lines: entries on each side and products formed
WITH ls AS (
    SELECT CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l FROM left_lines
), rs AS (
    SELECT CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l FROM right_lines
), m AS (
    SELECT CAST(split_part(l, ',', 1) AS BIGINT) AS i, CAST(split_part(l, ',', 2) AS BIGINT) AS j,
           CAST(split_part(l, ',', 3) AS DOUBLE) AS v FROM ls
), n AS (
    SELECT CAST(split_part(l, ',', 1) AS BIGINT) AS i, CAST(split_part(l, ',', 2) AS BIGINT) AS j,
           CAST(split_part(l, ',', 3) AS DOUBLE) AS v FROM rs
),
mk AS (SELECT j AS k, count(*) AS m_entries FROM m GROUP BY j),
nk AS (SELECT i AS k, count(*) AS n_entries FROM n GROUP BY i)
SELECT coalesce(mk.k, nk.k) AS k, coalesce(m_entries, 0) AS m_entries, coalesce(n_entries, 0) AS n_entries,
       coalesce(m_entries, 0) * coalesce(n_entries, 0) AS products
FROM mk FULL OUTER JOIN nk ON mk.k = nk.k
