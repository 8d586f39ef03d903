-- DuckDB; tables are registered as views under their names.
WITH pf AS (SELECT file, count(DISTINCT line_no) AS n_lines, count(*) - count(DISTINCT line_no) AS n_redelivered
            FROM edge_lines GROUP BY file)
SELECT coalesce(pf.file, g.file) AS file, g.dataset, g.file IS NOT NULL AS in_catalog,
       coalesce(pf.n_lines, 0) AS n_lines, coalesce(pf.n_redelivered, 0) AS n_redelivered,
       CASE WHEN g.file IS NULL THEN 'uncatalogued' WHEN coalesce(pf.n_lines, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM pf FULL OUTER JOIN graph_files g ON g.file = pf.file
