-- Per file and contract: rows, two-sided share, traded lots, day VWAP and receive-time span.
WITH t AS (SELECT DISTINCT ON (file_id, seq) * FROM futures_ticks ORDER BY file_id, seq),
     a AS (SELECT file_id, source_date, substring(symbol, 1, 2) AS product, symbol, count(*) AS rows,
                  avg(CASE WHEN bp0 > 0 AND ap0 > 0 THEN 1.0 ELSE 0.0 END) AS two_sided_share,
                  max(volume) AS lots, max(turnover) AS tv, min(local_time) AS first_ns, max(local_time) AS last_ns
           FROM t GROUP BY ALL)
SELECT a.file_id, a.source_date, a.product, a.symbol, a.rows, a.two_sided_share, a.lots,
       CASE WHEN a.lots <> 0 AND s.multiplier IS NOT NULL THEN a.tv / a.lots / s.multiplier END AS day_vwap,
       a.first_ns, a.last_ns
FROM a LEFT JOIN contract_specs s ON a.product = s.product
