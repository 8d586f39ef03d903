-- DuckDB; tables are registered as views under their names.
WITH once AS (SELECT DISTINCT ON (file, line_no) file, line_no, value FROM edge_lines),
  st AS (SELECT file, line_no, value, regexp_replace(value, '^\x{FEFF}?[ \t\r\n\f\v]*', '') AS s FROM once),
  tok AS (SELECT *, regexp_extract(s, '^([^ \t\r\n\f\v]+)', 1) AS t1,
                 regexp_extract(s, '^[^ \t\r\n\f\v]+[ \t\r\n\f\v]+([^ \t\r\n\f\v]+)', 1) AS t2,
                 s = '' OR starts_with(s, '#') AS skipped FROM st),
  parsed AS (SELECT file, line_no, value, skipped,
                    CASE WHEN regexp_full_match(t1, '[+-]?[0-9]+') THEN TRY_CAST(t1 AS BIGINT) END AS src,
                    CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+') THEN TRY_CAST(t2 AS BIGINT) END AS dst, t2 FROM tok),
  kept AS (SELECT *, CASE WHEN t2 = '' THEN 'one_token' WHEN src IS NULL THEN 'bad_first'
                          WHEN dst IS NULL THEN 'bad_second' END AS reason FROM parsed WHERE NOT skipped),
  pf AS (SELECT p.file, count(*) AS n_lines, count(*) FILTER (WHERE p.skipped) AS n_skipped,
                count(*) FILTER (WHERE NOT p.skipped AND k.reason IS NOT NULL) AS n_malformed,
                count(*) FILTER (WHERE NOT p.skipped AND k.reason IS NULL) AS n_edges
         FROM parsed p LEFT JOIN kept k USING (file, line_no) GROUP BY p.file),
  allf AS (SELECT coalesce(pf.file, g.file) AS file, g.dataset, pf.n_lines, pf.n_skipped, pf.n_malformed, pf.n_edges
           FROM pf FULL OUTER JOIN graph_files g ON g.file = pf.file)
SELECT dataset, count(DISTINCT file) AS n_files, coalesce(sum(n_lines), 0)::BIGINT AS n_lines,
       coalesce(sum(n_skipped), 0)::BIGINT AS n_skipped, coalesce(sum(n_malformed), 0)::BIGINT AS n_malformed,
       coalesce(sum(n_edges), 0)::BIGINT AS n_edges
FROM allf GROUP BY dataset
