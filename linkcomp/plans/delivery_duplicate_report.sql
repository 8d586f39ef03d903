-- DuckDB; tables are registered as views under their names.
WITH g AS (SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS gname, * FROM links),
c AS (SELECT gname, count(*) AS n FROM g GROUP BY gname, src, dst, graph, added_at, received_at),
d AS (SELECT DISTINCT gname, greatest(src, dst) AS a, least(src, dst) AS b, src > dst AS fwd FROM g
      WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
b AS (SELECT gname, count(*) AS n_both FROM (SELECT gname, a, b FROM d GROUP BY ALL HAVING count(*) = 2) GROUP BY gname)
SELECT c.gname AS graph, sum(n) AS n_rows, sum(n - 1) AS n_exact_repeats,
       coalesce(any_value(b.n_both), 0) AS n_both_directions,
       (SELECT count(*) FROM g WHERE g.gname IS NOT DISTINCT FROM c.gname AND src = dst) AS n_self_loop_rows
FROM c LEFT JOIN b ON b.gname IS NOT DISTINCT FROM c.gname GROUP BY c.gname
