-- DuckDB; tables are registered as views under their names.
WITH RECURSIVE
  named AS (
    SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS graph, src, dst, added_at, received_at
    FROM links WHERE graph IS NOT NULL),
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
  sizes AS (SELECT graph, component, count(*) AS n_nodes FROM lab GROUP BY ALL),
  pairs AS (SELECT DISTINCT graph, greatest(src, dst) AS a, least(src, dst) AS b FROM named
            WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
  ec AS (SELECT l.graph, l.component, count(*) AS n_edges FROM pairs p JOIN lab l ON l.graph = p.graph AND l.node = p.a GROUP BY ALL),
  lc AS (SELECT l.graph, l.component, count(*) AS n_self_loops
         FROM (SELECT DISTINCT graph, src FROM named WHERE src = dst) s JOIN lab l ON l.graph = s.graph AND l.node = s.src GROUP BY ALL)
SELECT s.graph, s.component, s.n_nodes, coalesce(ec.n_edges, 0) AS n_edges, coalesce(lc.n_self_loops, 0) AS n_self_loops
FROM sizes s LEFT JOIN ec USING (graph, component) LEFT JOIN lc USING (graph, component)
