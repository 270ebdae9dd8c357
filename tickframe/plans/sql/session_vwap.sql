-- Lots and average price of each liquid contract in each session, from rises of cumulative volume and turnover.
WITH s AS ({sessions}), l AS ({liquid_contracts}),
     starts AS (SELECT file_id, arg_min(local_time, seq) AS start_ns FROM futures_ticks GROUP BY file_id),
     t AS (SELECT file_id, symbol, volume, turnover,
                  CASE WHEN CAST(exchange_time AS HUGEINT) * 1000000 < start_ns THEN exchange_time + 86400000 ELSE exchange_time END AS r
           FROM futures_ticks JOIN starts USING (file_id) WHERE exchange_time IS NOT NULL),
     g AS (SELECT s.file_id, l.source_date, s.session, l.symbol, l.product,
                  coalesce((SELECT max(volume) FROM t WHERE t.file_id = s.file_id AND t.symbol = l.symbol AND r BETWEEN s.start_t AND s.end_t), 0) AS v,
                  coalesce((SELECT max(turnover) FROM t WHERE t.file_id = s.file_id AND t.symbol = l.symbol AND r BETWEEN s.start_t AND s.end_t), 0) AS w
           FROM s JOIN l ON s.file_id = l.file_id),
     c AS (SELECT *, max(v) OVER o AS cv, max(w) OVER o AS cw FROM g WINDOW o AS (PARTITION BY file_id, symbol ORDER BY session)),
     d AS (SELECT *, cv - coalesce(lag(cv) OVER o, 0) AS lots, cw - coalesce(lag(cw) OVER o, 0) AS value
           FROM c WINDOW o AS (PARTITION BY file_id, symbol ORDER BY session))
SELECT file_id, source_date, session, symbol, lots, value, CASE WHEN lots <> 0 THEN value / lots / multiplier END AS vwap
FROM d LEFT JOIN contract_specs p ON d.product = p.product
