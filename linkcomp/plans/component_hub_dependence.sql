-- DuckDB; tables are registered as views under their names.
WITH RECURSIVE
  named AS (
    SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS graph, src, dst, added_at, received_at
    FROM links WHERE graph IS NOT NULL),
  app AS (SELECT graph, src AS node, dst AS other, added_at, received_at FROM named WHERE src IS NOT NULL
          UNION ALL SELECT graph, dst, src, added_at, received_at FROM named
          WHERE dst IS NOT NULL AND (src IS NULL OR src <> dst)),
  deg AS (SELECT graph, node, count(DISTINCT other) FILTER (WHERE other <> node) AS degree, count(*) AS n_rows
          FROM app GROUP BY ALL),
  hubs AS (SELECT graph, node FROM deg WHERE degree >= 100),
  kept AS (SELECT n.graph, n.src, n.dst FROM named n
           WHERE NOT EXISTS (SELECT 1 FROM hubs h WHERE h.graph = n.graph AND (h.node = n.src OR h.node = n.dst))
           UNION ALL SELECT graph, node, NULL FROM deg WHERE degree < 100),
  piece_e AS (
    SELECT graph, src AS a, dst AS b FROM kept WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION SELECT graph, dst, src FROM kept WHERE src IS NOT NULL AND dst IS NOT NULL),
  piece_n AS (
    SELECT graph, src AS node FROM kept WHERE src IS NOT NULL
    UNION SELECT graph, dst FROM kept WHERE dst IS NOT NULL),
  piece(graph, node, component) USING KEY (graph, node) AS (
    SELECT graph, node, node FROM piece_n
    UNION
    SELECT e.graph, e.b, min(l.component)
    FROM piece l JOIN piece_e e ON e.graph = l.graph AND e.a = l.node
    LEFT JOIN recurring.piece r ON r.graph = e.graph AND r.node = e.b
    GROUP BY e.graph, e.b, r.component
    HAVING min(l.component) < r.component),
  lab_e AS (
    SELECT graph, src AS a, dst AS b FROM named WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION SELECT graph, dst, src FROM named WHERE src IS NOT NULL AND dst IS NOT NULL),
  lab_n AS (
    SELECT graph, src AS node FROM named WHERE src IS NOT NULL
    UNION SELECT graph, dst FROM named WHERE dst IS NOT NULL),
  lab(graph, node, component) USING KEY (graph, node) AS (
    SELECT graph, node, node FROM lab_n
    UNION
    SELECT e.graph, e.b, min(l.component)
    FROM lab l JOIN lab_e e ON e.graph = l.graph AND e.a = l.node
    LEFT JOIN recurring.lab r ON r.graph = e.graph AND r.node = e.b
    GROUP BY e.graph, e.b, r.component
    HAVING min(l.component) < r.component),
  j AS (SELECT l.graph, l.component, l.node, d.degree >= 100 AS is_hub, p.component AS piece
        FROM lab l JOIN deg d USING (graph, node) LEFT JOIN piece p USING (graph, node)),
  ps AS (SELECT graph, component, piece, count(*) AS size FROM j WHERE piece IS NOT NULL GROUP BY ALL)
SELECT j.graph, j.component, count(*) AS n_nodes, count(*) FILTER (WHERE is_hub) AS n_hubs,
       coalesce((SELECT count(*) FROM ps WHERE ps.graph = j.graph AND ps.component = j.component), 0) AS n_pieces,
       coalesce((SELECT max(size) FROM ps WHERE ps.graph = j.graph AND ps.component = j.component), 0) AS largest_piece
FROM j GROUP BY j.graph, j.component
