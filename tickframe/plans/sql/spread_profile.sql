-- Quoted spread in ticks per file and listed product, over two-sided quotes.
WITH t AS (SELECT DISTINCT ON (file_id, seq) * FROM futures_ticks ORDER BY file_id, seq),
     q AS (SELECT t.file_id, s.product, (t.ap0 - t.bp0) / s.tick_size AS st, t.ap0 <= t.bp0 AS crossed
           FROM t JOIN contract_specs s ON substring(t.symbol, 1, 2) = s.product WHERE t.bp0 > 0 AND t.ap0 > 0)
SELECT file_id, product, count(*) AS quotes, avg(st) AS mean_spread_ticks,
       avg(CASE WHEN abs(st - 1) <= 1e-6 THEN 1.0 ELSE 0.0 END) AS one_tick_share,
       avg(CASE WHEN crossed THEN 1.0 ELSE 0.0 END) AS crossed_share
FROM q GROUP BY ALL
