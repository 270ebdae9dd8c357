-- One-minute trade bars by receive time, exact repeated rows counted once.
WITH t AS (SELECT DISTINCT ON (file_id, seq) 'SHFE' AS market, file_id, seq, source_date, symbol, local_time, last, lastsize FROM futures_ticks
           UNION ALL
           (SELECT DISTINCT ON (file_id, seq) 'KRX' AS market, file_id, seq, source_date, symbol, local_time, last, lastsize FROM option_ticks))
SELECT market, file_id, source_date, symbol, make_timestamp(local_time // 60000000000 * 60000000) AS bar_start,
       arg_min(last, seq) AS open, max(last) AS high, min(last) AS low, arg_max(last, seq) AS close,
       count(*) AS trades, CAST(sum(lastsize) AS BIGINT) AS lots, sum(last * lastsize) / sum(lastsize) AS vwap
FROM t WHERE lastsize > 0 AND last IS NOT NULL GROUP BY ALL
