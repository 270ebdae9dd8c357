-- Lead contracts' price relative to their first price of the session, sessions 0 to 2.
WITH p AS ({session_panel}),
     l AS (SELECT *, first_value(px_0s IGNORE NULLS) OVER (PARTITION BY file_id, session, symbol ORDER BY t
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS p0
           FROM p WHERE is_leader AND session < 3)
SELECT file_id, source_date, session, t, substring(symbol, 1, 2) AS product, px_0s / p0 AS now, trade_date FROM l
