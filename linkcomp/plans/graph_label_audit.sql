-- DuckDB; tables are registered as views under their names.
SELECT l.graph AS raw_graph, lower(regexp_replace(l.graph, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS n_rows,
       coalesce(lower(regexp_replace(l.graph, '^\s+|\s+$', '', 'g')) IN (SELECT graph FROM graph_catalog), false) AS in_catalog,
       lower(regexp_replace(l.graph, '^\s+|\s+$', '', 'g')) <> l.graph AS changed
FROM links l GROUP BY l.graph
