-- DuckDB; tables are registered as views under their names.
SELECT count(*) AS n_nodes FROM (SELECT src FROM links WHERE src IS NOT NULL UNION SELECT dst FROM links WHERE dst IS NOT NULL)
