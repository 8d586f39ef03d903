-- DuckDB; tables are registered as views under their names.
-- Rows and distinct undirected links per graph and creation day (UTC).
WITH named AS (
    SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS graph, src, dst, added_at, received_at
    FROM links WHERE graph IS NOT NULL)
SELECT graph, CAST(added_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN [least(src, dst), greatest(src, dst)] END) AS n_links
FROM named GROUP BY ALL
