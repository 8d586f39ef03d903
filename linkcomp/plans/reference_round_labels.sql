-- DuckDB; tables are registered as views under their names.
-- Two rounds of the plain min-label rule, then each id's smallest label.
WITH p0 AS (SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
p1 AS (
  WITH sym AS (SELECT src AS u, dst AS x FROM p0 UNION SELECT dst, src FROM p0),
  m AS (SELECT u, least(u, min(x)) AS m FROM sym GROUP BY u)
  SELECT DISTINCT * FROM (
    SELECT m.m AS src, sym.x AS dst FROM sym JOIN m USING (u)
    UNION ALL SELECT m.m, m.u FROM m) t WHERE src <> dst),
p2 AS (
  WITH sym AS (SELECT src AS u, dst AS x FROM p1 UNION SELECT dst, src FROM p1),
  m AS (SELECT u, least(u, min(x)) AS m FROM sym GROUP BY u)
  SELECT DISTINCT * FROM (
    SELECT m.m AS src, sym.x AS dst FROM sym JOIN m USING (u)
    UNION ALL SELECT m.m, m.u FROM m) t WHERE src <> dst),
fin AS (
  SELECT * FROM p1 WHERE (SELECT count(*) FROM (SELECT src, dst FROM p1 EXCEPT SELECT src, dst FROM p0)) = 0
  UNION ALL
  SELECT * FROM p2 WHERE (SELECT count(*) FROM (SELECT src, dst FROM p1 EXCEPT SELECT src, dst FROM p0)) > 0)
SELECT node, min(label) AS component FROM (
  SELECT dst AS node, src AS label FROM fin UNION ALL SELECT src, src FROM fin) t GROUP BY node
