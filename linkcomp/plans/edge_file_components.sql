-- DuckDB; tables are registered as views under their names.
WITH RECURSIVE once AS (SELECT DISTINCT ON (file, line_no) file, line_no, value FROM edge_lines),
  st AS (SELECT file, line_no, value, regexp_replace(value, '^\x{FEFF}?[ \t\r\n\f\v]*', '') AS s FROM once),
  tok AS (SELECT *, regexp_extract(s, '^([^ \t\r\n\f\v]+)', 1) AS t1,
                 regexp_extract(s, '^[^ \t\r\n\f\v]+[ \t\r\n\f\v]+([^ \t\r\n\f\v]+)', 1) AS t2,
                 s = '' OR starts_with(s, '#') AS skipped FROM st),
  parsed AS (SELECT file, line_no, value, skipped,
                    CASE WHEN regexp_full_match(t1, '[+-]?[0-9]+') THEN TRY_CAST(t1 AS BIGINT) END AS src,
                    CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+') THEN TRY_CAST(t2 AS BIGINT) END AS dst, t2 FROM tok),
  kept AS (SELECT *, CASE WHEN t2 = '' THEN 'one_token' WHEN src IS NULL THEN 'bad_first'
                          WHEN dst IS NULL THEN 'bad_second' END AS reason FROM parsed WHERE NOT skipped),
  fe AS (SELECT file, src, dst FROM kept),
  lab_e AS (
    SELECT file, src AS a, dst AS b FROM fe WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION SELECT file, dst, src FROM fe WHERE src IS NOT NULL AND dst IS NOT NULL),
  lab_n AS (
    SELECT file, src AS node FROM fe WHERE src IS NOT NULL
    UNION SELECT file, dst FROM fe WHERE dst IS NOT NULL),
  lab(file, node, component) USING KEY (file, node) AS (
    SELECT file, node, node FROM lab_n
    UNION
    SELECT e.file, e.b, min(l.component)
    FROM lab l JOIN lab_e e ON e.file = l.file AND e.a = l.node
    LEFT JOIN recurring.lab r ON r.file = e.file AND r.node = e.b
    GROUP BY e.file, e.b, r.component
    HAVING min(l.component) < r.component)
SELECT file, node, component FROM lab
