-- DuckDB; tables are registered as views under their names.
WITH named AS (
    SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS graph, src, dst, added_at, received_at
    FROM links WHERE graph IS NOT NULL),
  app AS (SELECT graph, src AS node, dst AS other, added_at, received_at FROM named WHERE src IS NOT NULL
          UNION ALL SELECT graph, dst, src, added_at, received_at FROM named
          WHERE dst IS NOT NULL AND (src IS NULL OR src <> dst))
SELECT node, list(DISTINCT graph ORDER BY graph) AS graphs, count(*) AS n_rows
FROM app GROUP BY node HAVING count(DISTINCT graph) >= 2
