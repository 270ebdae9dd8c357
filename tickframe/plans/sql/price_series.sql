-- Liquid contracts' repaired exchange-time series: rollover, 500 ms collision bump, last row per time.
WITH liquid AS (
       WITH v AS (SELECT file_id, symbol, substring(symbol, 1, 2) AS product, volume, seq FROM futures_ticks),
            m AS (SELECT file_id, symbol, product, max(volume) AS max_volume FROM v GROUP BY ALL),
            f AS (SELECT m.*, (SELECT min(seq) FROM v WHERE v.file_id = m.file_id AND v.symbol = m.symbol
                                                       AND v.volume = m.max_volume) AS first_seq FROM m),
            r AS (SELECT *, row_number() OVER (PARTITION BY file_id, product
                                               ORDER BY max_volume DESC, first_seq, symbol) AS rank,
                         max(max_volume) OVER (PARTITION BY file_id, product) AS top FROM f)
       SELECT file_id, symbol, rank = 1 AS is_leader FROM r
       WHERE (rank = 1 AND top >= 10000) OR (rank = 2 AND top >= 10000 AND max_volume > 0.1 * top)),
     starts AS (SELECT file_id, arg_min(local_time, seq) AS start_ns FROM futures_ticks GROUP BY file_id),
     specs AS (SELECT * FROM contract_specs),
     firsts AS (SELECT file_id, symbol, exchange_time, turnover, min(seq) AS seq
                FROM futures_ticks GROUP BY file_id, symbol, exchange_time, turnover),
     rows AS (SELECT DISTINCT ON (t.file_id, t.seq) t.*,
                     CASE WHEN t.bp0 > 0 AND t.ap0 > 0 AND t.bz0 + t.az0 > 0 AND s.tick_size IS NOT NULL THEN
                          CASE WHEN t.ap0 - t.bp0 < 1.5 * s.tick_size
                               THEN (t.bp0 * t.az0 + t.ap0 * t.bz0) / (t.bz0 + t.az0)
                               ELSE (t.bp0 + t.ap0) / 2 END END AS wmid
              FROM futures_ticks t JOIN firsts d ON t.file_id = d.file_id AND t.seq = d.seq
              LEFT JOIN specs s ON substring(t.symbol, 1, 2) = s.product
              WHERE t.exchange_time IS NOT NULL),
     rolled AS (SELECT r.file_id, r.symbol, r.seq, r.wmid, l.is_leader,
                       CASE WHEN CAST(r.exchange_time AS HUGEINT) * 1000000 < st.start_ns
                            THEN r.exchange_time + 86400000 ELSE r.exchange_time END AS r
                FROM rows r JOIN liquid l USING (file_id, symbol) JOIN starts st USING (file_id)),
     bumped AS (SELECT *, CASE WHEN r = lag(r) OVER (PARTITION BY file_id, symbol ORDER BY r, seq)
                               THEN r + 500 ELSE r END AS t FROM rolled),
     kept AS (SELECT *, row_number() OVER (PARTITION BY file_id, symbol, t ORDER BY seq DESC) AS rn FROM bumped)
SELECT file_id, symbol, t, seq, wmid, is_leader, symbol || CASE WHEN is_leader THEN '' ELSE '$' END AS label
FROM kept WHERE rn = 1
