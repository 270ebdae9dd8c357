-- Distinct futures ticks with product, contract specs, VWAP and size-weighted mid.
WITH t AS (SELECT DISTINCT ON (file_id, seq) * FROM futures_ticks ORDER BY file_id, seq)
SELECT t.file_id, t.seq, t.source_date, t.symbol, substring(t.symbol, 1, 2) AS product,
       s.multiplier, s.tick_size,
       CASE WHEN t.volume <> 0 AND s.multiplier IS NOT NULL THEN t.turnover / t.volume / s.multiplier END AS vwap,
       CASE WHEN t.bp0 > 0 AND t.ap0 > 0 AND t.bz0 + t.az0 > 0 AND s.tick_size IS NOT NULL THEN
            CASE WHEN t.ap0 - t.bp0 < 1.5 * s.tick_size
                 THEN (t.bp0 * t.az0 + t.ap0 * t.bz0) / (t.bz0 + t.az0)
                 ELSE (t.bp0 + t.ap0) / 2 END END AS wmid
FROM t LEFT JOIN contract_specs s ON substring(t.symbol, 1, 2) = s.product
