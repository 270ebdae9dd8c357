-- Daily closes of each product's lead contracts, scaled by the price ratio at every later roll.
WITH v AS (SELECT file_id, source_date, symbol, max(volume) AS mv FROM futures_ticks GROUP BY ALL),
     d AS (SELECT substring(symbol, 1, 2) AS product, source_date, symbol, sum(mv) AS vol FROM v GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY product, source_date ORDER BY vol DESC, symbol) AS rn FROM d),
     l AS (SELECT product, source_date, symbol AS leader FROM r WHERE rn = 1 AND vol >= 10000),
     e AS ({enrich_futures}),
     k AS (SELECT e.source_date, e.symbol, arg_max(wmid, (t.local_time, e.file_id, e.seq)) AS close
           FROM e JOIN futures_ticks t ON e.file_id = t.file_id AND e.seq = t.seq WHERE wmid IS NOT NULL GROUP BY ALL),
     p AS (SELECT *, lag(source_date) OVER w AS pd, lag(leader) OVER w AS old FROM l WINDOW w AS (PARTITION BY product ORDER BY source_date)),
     f AS (SELECT p.product, p.source_date, p.leader, a.close,
                  CASE WHEN p.old <> p.leader THEN coalesce(b.close / c.close, 1) ELSE 1 END AS factor
           FROM p LEFT JOIN k a ON a.symbol = p.leader AND a.source_date = p.source_date
                  LEFT JOIN k b ON b.symbol = p.leader AND b.source_date = p.pd
                  LEFT JOIN k c ON c.symbol = p.old AND c.source_date = p.pd)
SELECT *, close * coalesce((SELECT product(g.factor) FROM f g WHERE g.product = f.product AND g.source_date > f.source_date), 1) AS adj_close FROM f
