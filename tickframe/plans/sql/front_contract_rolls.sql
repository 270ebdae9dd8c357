-- Dates on which a product's lead contract (by summed traded volume) changes.
WITH v AS (SELECT file_id, source_date, symbol, max(volume) AS mv FROM futures_ticks GROUP BY ALL),
     d AS (SELECT substring(symbol, 1, 2) AS product, source_date, symbol, sum(mv) AS vol FROM v GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY product, source_date ORDER BY vol DESC, symbol) AS rn FROM d),
     l AS (SELECT product, source_date, symbol AS leader FROM r WHERE rn = 1 AND vol >= 10000),
     p AS (SELECT *, lag(source_date) OVER w AS prev_date, lag(leader) OVER w AS prev_leader
           FROM l WINDOW w AS (PARTITION BY product ORDER BY source_date))
SELECT product, source_date, leader, prev_date, prev_leader FROM p WHERE prev_leader IS NOT NULL AND prev_leader <> leader
