-- DuckDB; tables are registered as views under their names.
SELECT lower(regexp_replace(graph, '^\s+|\s+$', '', 'g')) AS graph, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(added_at) > 3600000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(added_at)) / 1e6) AS max_delay_seconds,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(added_at) > 3600000000) / count(*) AS late_share
FROM links GROUP BY 1
