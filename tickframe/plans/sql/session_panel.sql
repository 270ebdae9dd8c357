-- Every liquid contract's price at twelve offsets around each session moment, by ASOF joins.
WITH ps AS ({price_series}),
     times AS (SELECT DISTINCT file_id, t FROM ps),
     g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1200000 THEN 1 ELSE 0 END AS s
           FROM times WINDOW w AS (PARTITION BY file_id ORDER BY t)),
     tl AS (SELECT file_id, t, CAST(sum(s) OVER (PARTITION BY file_id ORDER BY t) - 1 AS INTEGER) AS session FROM g),
     liquid AS ({liquid_contracts}),
     grid AS (SELECT tl.file_id, tl.session, tl.t, l.symbol, l.is_leader FROM tl JOIN liquid l USING (file_id)),
     px AS (SELECT ps.file_id, tl.session, ps.symbol, ps.t, ps.wmid FROM ps JOIN tl USING (file_id, t)
            WHERE ps.wmid IS NOT NULL),
     starts AS ({day_start})
SELECT g.file_id, st.source_date, st.trade_date, g.session, g.symbol, g.t,
       g.symbol || CASE WHEN g.is_leader THEN '' ELSE '$' END AS label, g.is_leader,
       a.wmid AS px_m300s, b.wmid AS px_m60s, c.wmid AS px_m30s, d.wmid AS px_m10s, e.wmid AS px_m5s,
       f.wmid AS px_m1s, h.wmid AS px_0s, i.wmid AS px_p5s, j.wmid AS px_p10s, k.wmid AS px_p30s,
       m.wmid AS px_p60s, n.wmid AS px_p300s
FROM grid g
JOIN starts st ON st.file_id = g.file_id
ASOF LEFT JOIN px a ON a.file_id = g.file_id AND a.session = g.session AND a.symbol = g.symbol AND g.t - 300000 >= a.t
ASOF LEFT JOIN px b ON b.file_id = g.file_id AND b.session = g.session AND b.symbol = g.symbol AND g.t - 60000 >= b.t
ASOF LEFT JOIN px c ON c.file_id = g.file_id AND c.session = g.session AND c.symbol = g.symbol AND g.t - 30000 >= c.t
ASOF LEFT JOIN px d ON d.file_id = g.file_id AND d.session = g.session AND d.symbol = g.symbol AND g.t - 10000 >= d.t
ASOF LEFT JOIN px e ON e.file_id = g.file_id AND e.session = g.session AND e.symbol = g.symbol AND g.t - 5000 >= e.t
ASOF LEFT JOIN px f ON f.file_id = g.file_id AND f.session = g.session AND f.symbol = g.symbol AND g.t - 1000 >= f.t
ASOF LEFT JOIN px h ON h.file_id = g.file_id AND h.session = g.session AND h.symbol = g.symbol AND g.t >= h.t
ASOF LEFT JOIN px i ON i.file_id = g.file_id AND i.session = g.session AND i.symbol = g.symbol AND g.t + 5000 >= i.t
ASOF LEFT JOIN px j ON j.file_id = g.file_id AND j.session = g.session AND j.symbol = g.symbol AND g.t + 10000 >= j.t
ASOF LEFT JOIN px k ON k.file_id = g.file_id AND k.session = g.session AND k.symbol = g.symbol AND g.t + 30000 >= k.t
ASOF LEFT JOIN px m ON m.file_id = g.file_id AND m.session = g.session AND m.symbol = g.symbol AND g.t + 60000 >= m.t
ASOF LEFT JOIN px n ON n.file_id = g.file_id AND n.session = g.session AND n.symbol = g.symbol AND g.t + 300000 >= n.t
