-- DuckDB; tables are registered as views under their names.
WITH p AS (SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT node, min(label) AS component FROM (
  SELECT dst AS node, src AS label FROM p UNION ALL SELECT src, src FROM p) t GROUP BY node
