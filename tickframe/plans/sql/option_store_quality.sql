-- Fault counts per stored option file.
WITH t AS (SELECT DISTINCT ON (file_id, seq) * FROM option_ticks ORDER BY file_id, seq),
     a AS (SELECT file_id, count(*) AS n_all FROM option_ticks GROUP BY file_id)
SELECT t.file_id, source_date, count(*) AS rows, any_value(a.n_all) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE bp0 <= 0) AS no_bid, count(*) FILTER (WHERE ap0 <= 0) AS no_ask,
       count(*) FILTER (WHERE exchange_time IS NULL) AS null_exchange_time,
       count(*) FILTER (WHERE kind IN ('C', 'P')) AS options,
       count(*) FILTER (WHERE kind IN ('C', 'P') AND strike IS NULL) AS missing_strike,
       count(*) FILTER (WHERE kind IN ('C', 'P') AND expiry < source_date) AS expired,
       count(DISTINCT symbol) AS symbols
FROM t JOIN a USING (file_id) GROUP BY t.file_id, source_date
