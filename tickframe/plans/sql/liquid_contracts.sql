-- Per file and product, the leader (at least 10,000 lots) and a runner-up above 10% of it.
WITH v AS (SELECT file_id, source_date, symbol, substring(symbol, 1, 2) AS product, volume, seq FROM futures_ticks),
     m AS (SELECT file_id, source_date, symbol, product, max(volume) AS max_volume FROM v
           GROUP BY file_id, source_date, symbol, product),
     f AS (SELECT m.*, (SELECT min(seq) FROM v WHERE v.file_id = m.file_id AND v.symbol = m.symbol
                                                AND v.volume = m.max_volume) AS first_seq FROM m),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_id, product
                                             ORDER BY max_volume DESC, first_seq, symbol) AS INTEGER) AS rank,
                  max(max_volume) OVER (PARTITION BY file_id, product) AS top FROM f)
SELECT file_id, source_date, product, symbol, max_volume, rank, rank = 1 AS is_leader FROM r
WHERE (rank = 1 AND top >= 10000) OR (rank = 2 AND top >= 10000 AND max_volume > 0.1 * top)
