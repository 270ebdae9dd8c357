-- The nearest future's latest two-sided quote before each option row, by ASOF join on position.
WITH t AS (SELECT DISTINCT ON (file_id, seq) * FROM option_ticks ORDER BY file_id, seq),
     fut AS (SELECT file_id, arg_min(symbol, (expiry, symbol)) AS fut_symbol FROM t
             WHERE kind = 'F' AND expiry >= source_date GROUP BY file_id),
     q AS (SELECT t.file_id, t.seq AS fut_seq, t.bp0 AS fut_bid, t.ap0 AS fut_ask
           FROM t JOIN fut ON t.file_id = fut.file_id AND t.symbol = fut.fut_symbol WHERE t.bp0 > 0 AND t.ap0 > 0),
     o AS (SELECT file_id, seq FROM t WHERE kind IN ('C', 'P'))
SELECT o.file_id, o.seq, fut.fut_symbol, q.fut_seq, q.fut_bid, q.fut_ask, (q.fut_bid + q.fut_ask) / 2 AS forward
FROM o LEFT JOIN fut USING (file_id)
ASOF LEFT JOIN q ON q.file_id = o.file_id AND o.seq > q.fut_seq
