-- Sessions of each file's union timeline, split at gaps over 20 minutes.
WITH times AS (SELECT DISTINCT file_id, t FROM ({price_series})),
     g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1200000 THEN 1 ELSE 0 END AS s
           FROM times WINDOW w AS (PARTITION BY file_id ORDER BY t)),
     n AS (SELECT *, CAST(sum(s) OVER (PARTITION BY file_id ORDER BY t) - 1 AS INTEGER) AS session FROM g)
SELECT file_id, session, min(t) AS start_t, max(t) AS end_t, count(*) AS n_times FROM n GROUP BY ALL
