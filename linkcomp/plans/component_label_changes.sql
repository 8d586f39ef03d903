-- DuckDB; tables are registered as views under their names.
WITH RECURSIVE
  named AS (
    SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS graph, src, dst, added_at, received_at
    FROM links WHERE graph IS NOT NULL),
  named_before AS (
    SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS graph, src, dst, added_at, received_at
    FROM links WHERE graph IS NOT NULL AND received_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
  old_e AS (
    SELECT graph, src AS a, dst AS b FROM named_before WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION SELECT graph, dst, src FROM named_before WHERE src IS NOT NULL AND dst IS NOT NULL),
  old_n AS (
    SELECT graph, src AS node FROM named_before WHERE src IS NOT NULL
    UNION SELECT graph, dst FROM named_before WHERE dst IS NOT NULL),
  old(graph, node, component) USING KEY (graph, node) AS (
    SELECT graph, node, node FROM old_n
    UNION
    SELECT e.graph, e.b, min(l.component)
    FROM old l JOIN old_e e ON e.graph = l.graph AND e.a = l.node
    LEFT JOIN recurring.old r ON r.graph = e.graph AND r.node = e.b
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
    HAVING min(l.component) < r.component)
SELECT a.graph, a.node, o.component AS old_component, a.component AS new_component
FROM lab a LEFT JOIN old o USING (graph, node)
WHERE o.component IS NULL OR o.component <> a.component
