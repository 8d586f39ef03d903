-- DuckDB; tables are registered as views under their names.
WITH p0 AS (SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
p1 AS (
  WITH sym AS (SELECT src AS u, dst AS x FROM p0 UNION SELECT dst, src FROM p0),
  m AS (SELECT u, least(u, min(x)) AS m FROM sym GROUP BY u)
  SELECT DISTINCT * FROM (
    SELECT m.m AS src, sym.x AS dst FROM sym JOIN m USING (u)
    UNION ALL SELECT m.m, m.u FROM m) t WHERE src <> dst)
SELECT src, dst FROM p1
