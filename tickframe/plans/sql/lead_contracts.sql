-- Per file and product, the contract whose row first reaches the product's greatest volume.
WITH t AS (SELECT *, substring(symbol, 1, 2) AS product,
                  max(volume) OVER (PARTITION BY file_id, substring(symbol, 1, 2)) AS top
           FROM futures_ticks),
     r AS (SELECT *, row_number() OVER (PARTITION BY file_id, product ORDER BY seq) AS rn
           FROM t WHERE volume = top)
SELECT file_id, product, symbol, seq, volume AS max_volume FROM r WHERE rn = 1
