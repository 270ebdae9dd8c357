-- First row (lowest seq) per file, exchange time, symbol and turnover.
SELECT file_id, min(seq) AS seq, symbol, exchange_time, turnover
FROM futures_ticks GROUP BY file_id, symbol, exchange_time, turnover
