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
  e AS (SELECT file, greatest(src, dst) AS a, least(src, dst) AS b FROM kept WHERE reason IS NULL)
SELECT file, count(*) AS n_edge_lines, count(DISTINCT (a, b)) AS n_distinct, count(*) - count(DISTINCT (a, b)) AS n_repeated
FROM e GROUP BY file
