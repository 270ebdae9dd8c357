-- Each file's first receive time and its Shanghai trade date (UTC+8, no daylight saving).
WITH s AS (SELECT file_id, source_date, min(seq) AS start_seq FROM futures_ticks GROUP BY file_id, source_date)
SELECT DISTINCT s.file_id, s.source_date, s.start_seq, t.local_time AS start_ns,
       CAST(to_timestamp(floor(t.local_time / 1000000) / 1000.0 + 8 * 3600) AT TIME ZONE 'UTC' AS DATE) AS trade_date
FROM s JOIN futures_ticks t ON t.file_id = s.file_id AND t.seq = s.start_seq
