-- DuckDB; tables are registered as views under their names.
SELECT src, dst FROM links ORDER BY src ASC NULLS FIRST, dst ASC NULLS FIRST LIMIT 10
