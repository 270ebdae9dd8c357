-- Fault counts per stored futures file.
WITH t AS (SELECT DISTINCT ON (file_id, seq) * FROM futures_ticks ORDER BY file_id, seq),
     m AS (SELECT *, max(exchange_time) OVER (PARTITION BY file_id, symbol ORDER BY seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM t),
     a AS (SELECT file_id, count(*) AS n_all FROM futures_ticks GROUP BY file_id)
SELECT m.file_id, source_date, count(*) AS rows, any_value(a.n_all) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE NOT (bp0 > 0 AND ap0 > 0)) AS one_sided,
       count(*) FILTER (WHERE exchange_time IS NULL) AS null_exchange_time,
       count(*) FILTER (WHERE substring(symbol, 1, 2) NOT IN (SELECT product FROM contract_specs)) AS unlisted_product,
       count(*) FILTER (WHERE exchange_time < prior) AS late_rows,
       count(DISTINCT symbol) AS symbols
FROM m JOIN a USING (file_id) GROUP BY m.file_id, source_date
