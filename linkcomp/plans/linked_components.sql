-- DuckDB; tables are registered as views under their names.
-- Labels of nodes that share a row with another node.
WITH RECURSIVE
  all_links AS (SELECT src, dst FROM links),
  lab_e AS (
    SELECT src AS a, dst AS b FROM all_links WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION SELECT dst, src FROM all_links WHERE src IS NOT NULL AND dst IS NOT NULL),
  lab_n AS (
    SELECT src AS node FROM all_links WHERE src IS NOT NULL
    UNION SELECT dst FROM all_links WHERE dst IS NOT NULL),
  lab(node, component) USING KEY (node) AS (
    SELECT node, node FROM lab_n
    UNION
    SELECT e.b, min(l.component)
    FROM lab l JOIN lab_e e ON e.a = l.node
    LEFT JOIN recurring.lab r ON r.node = e.b
    GROUP BY e.b, r.component
    HAVING min(l.component) < r.component)
SELECT node, component FROM lab
WHERE node IN (SELECT src FROM links WHERE dst IS NOT NULL AND src <> dst
               UNION SELECT dst FROM links WHERE src IS NOT NULL AND src <> dst)
