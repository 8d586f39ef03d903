-- DuckDB; tables are registered as views under their names.
SELECT DISTINCT greatest(src, dst) AS src, least(src, dst) AS dst
FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
