-- neighbours, triangles and clustering coefficient of every node of link_entries
WITH near AS (
    SELECT i AS a, j AS b FROM link_entries WHERE i <> j UNION SELECT j, i FROM link_entries WHERE i <> j
), nodes AS (SELECT i AS node FROM link_entries UNION SELECT j FROM link_entries),
degrees AS (SELECT a AS node, count(*) AS neighbours FROM near GROUP BY a),
corners AS (
    SELECT x.a AS node, count(*) AS triangles FROM near x JOIN near y ON x.b = y.a JOIN near z ON y.b = z.a AND z.b = x.a
    WHERE x.b < y.b GROUP BY x.a
)
SELECT node, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) ELSE 0.0 END AS clustering
FROM nodes LEFT JOIN degrees USING (node) LEFT JOIN corners USING (node)
