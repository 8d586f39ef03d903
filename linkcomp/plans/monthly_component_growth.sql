-- DuckDB; tables are registered as views under their names.
WITH RECURSIVE
  named AS (
    SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS graph, src, dst, added_at, received_at
    FROM links WHERE graph IS NOT NULL),
  cut AS (SELECT unnest([TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-03-01 00:00:00+00',
                        TIMESTAMPTZ '2026-04-01 00:00:00+00', TIMESTAMPTZ '2026-05-01 00:00:00+00',
                        TIMESTAMPTZ '2026-06-01 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00']) AS cutoff),
  rep AS (SELECT n.graph || '|' || strftime(c.cutoff, '%Y-%m-%d') AS gc, n.src, n.dst FROM named n JOIN cut c ON n.added_at < c.cutoff),
  lab_e AS (
    SELECT gc, src AS a, dst AS b FROM rep WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION SELECT gc, dst, src FROM rep WHERE src IS NOT NULL AND dst IS NOT NULL),
  lab_n AS (
    SELECT gc, src AS node FROM rep WHERE src IS NOT NULL
    UNION SELECT gc, dst FROM rep WHERE dst IS NOT NULL),
  lab(gc, node, component) USING KEY (gc, node) AS (
    SELECT gc, node, node FROM lab_n
    UNION
    SELECT e.gc, e.b, min(l.component)
    FROM lab l JOIN lab_e e ON e.gc = l.gc AND e.a = l.node
    LEFT JOIN recurring.lab r ON r.gc = e.gc AND r.node = e.b
    GROUP BY e.gc, e.b, r.component
    HAVING min(l.component) < r.component),
  grid AS (SELECT DISTINCT n.graph, c.cutoff FROM named n CROSS JOIN cut c),
  e AS (SELECT n.graph, c.cutoff, count(*) AS n_edges FROM named n JOIN cut c ON n.added_at < c.cutoff GROUP BY ALL),
  k AS (SELECT gc, count(*) AS n_nodes, count(DISTINCT component) AS n_components FROM lab GROUP BY gc)
SELECT g.graph, g.cutoff, coalesce(e.n_edges, 0) AS n_edges, coalesce(k.n_nodes, 0) AS n_nodes,
       coalesce(k.n_components, 0) AS n_components
FROM grid g LEFT JOIN e USING (graph, cutoff)
LEFT JOIN k ON k.gc = g.graph || '|' || strftime(g.cutoff, '%Y-%m-%d')
