-- DuckDB; tables are registered as views under their names.
SELECT DISTINCT src, dst FROM links
