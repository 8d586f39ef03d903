-- DuckDB; tables are registered as views under their names.
SELECT DISTINCT l.src, l.dst FROM links l
WHERE l.src IS NOT NULL AND l.dst IS NOT NULL AND l.src <> l.dst
  AND NOT EXISTS (SELECT 1 FROM links r WHERE r.src = l.dst AND r.dst = l.src)
