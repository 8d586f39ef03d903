-- DuckDB; tables are registered as views under their names.
WITH h AS (SELECT src AS node, dst AS other FROM links UNION ALL SELECT dst, src FROM links)
SELECT node, least(node, coalesce(min(other), node)) AS min_id FROM h WHERE node IS NOT NULL GROUP BY node
