-- DuckDB; tables are registered as views under their names.
SELECT count(*) AS n_edges FROM links
