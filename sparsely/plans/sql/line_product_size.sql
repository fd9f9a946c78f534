-- one-row size forecast of left_lines x right_lines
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
mk AS (SELECT j AS k, count(*) AS mc FROM m GROUP BY j),
nk AS (SELECT i AS k, count(*) AS nc FROM n GROUP BY i),
fan AS (SELECT mk.k, mc * nc AS p FROM mk JOIN nk ON mk.k = nk.k)
SELECT (SELECT count(*) FROM m) AS m_entries, (SELECT count(*) FROM n) AS n_entries,
       (SELECT count(*) FROM fan) AS inner_indices, (SELECT coalesce(sum(p), 0) FROM fan) AS products,
       (SELECT max(p) FROM fan) AS max_products,
       (SELECT k FROM fan ORDER BY p DESC, k LIMIT 1) AS hot_k
