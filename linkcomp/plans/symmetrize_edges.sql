-- DuckDB; tables are registered as views under their names.
SELECT src, dst FROM links UNION ALL SELECT dst, src FROM links
