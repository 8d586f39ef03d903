-- DuckDB; tables are registered as views under their names.
WITH k AS (
  SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS graph, src, dst, added_at, received_at FROM links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND graph IS NOT NULL
    AND lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) IN (SELECT graph FROM graph_catalog))
SELECT graph, greatest(src, dst) AS src, least(src, dst) AS dst, count(*) AS n_rows,
       min(added_at) AS first_added_at, min(received_at) AS first_received_at
FROM k GROUP BY ALL
