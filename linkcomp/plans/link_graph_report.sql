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
  rows_ AS (SELECT graph, count(*) AS n_edges FROM named GROUP BY graph),
  nodes AS (SELECT graph, count(*) AS n_nodes, count(DISTINCT component) AS n_components FROM lab GROUP BY graph),
  names AS (SELECT graph FROM graph_catalog UNION SELECT graph FROM named)
SELECT g.graph, c.title, coalesce(r.n_edges, 0) AS n_edges, coalesce(n.n_nodes, 0) AS n_nodes,
       coalesce(n.n_components, 0) AS n_components
FROM names g LEFT JOIN graph_catalog c USING (graph) LEFT JOIN rows_ r USING (graph) LEFT JOIN nodes n USING (graph)
