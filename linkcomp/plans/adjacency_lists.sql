-- DuckDB; tables are registered as views under their names.
WITH nb AS (
  SELECT src AS node, dst AS nb FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION SELECT dst, src FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
nodes AS (SELECT src AS node FROM links WHERE src IS NOT NULL UNION SELECT dst FROM links WHERE dst IS NOT NULL)
SELECT n.node, coalesce(list(nb.nb ORDER BY nb.nb) FILTER (WHERE nb.nb IS NOT NULL), []::BIGINT[]) AS neighbors
FROM nodes n LEFT JOIN nb ON nb.node = n.node GROUP BY n.node
