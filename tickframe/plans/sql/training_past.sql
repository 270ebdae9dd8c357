-- Lead contracts' normalised look-back moves, sessions 0 to 2.
WITH p AS ({session_panel}),
     l AS (SELECT *, first_value(px_0s IGNORE NULLS) OVER (PARTITION BY file_id, session, symbol ORDER BY t
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS p0
           FROM p WHERE is_leader AND session < 3)
SELECT file_id, source_date, session, t, substring(symbol, 1, 2) AS product,
       px_m300s / p0 - px_0s / p0 AS m300s, px_m60s / p0 - px_0s / p0 AS m60s, px_m30s / p0 - px_0s / p0 AS m30s,
       px_m10s / p0 - px_0s / p0 AS m10s, px_m5s / p0 - px_0s / p0 AS m5s, px_m1s / p0 - px_0s / p0 AS m1s
FROM l
