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
  app AS (SELECT graph, src AS node, dst AS other, added_at, received_at FROM named WHERE src IS NOT NULL
          UNION ALL SELECT graph, dst, src, added_at, received_at FROM named
          WHERE dst IS NOT NULL AND (src IS NULL OR src <> dst)),
  deg AS (SELECT graph, node, count(DISTINCT other) FILTER (WHERE other <> node) AS degree, count(*) AS n_rows
          FROM app GROUP BY ALL)
SELECT graph, CAST(rank AS INTEGER) AS rank, node, degree, component FROM (
  SELECT *, row_number() OVER (PARTITION BY graph ORDER BY degree DESC, node) AS rank FROM deg)
JOIN lab USING (graph, node) WHERE rank <= 20
