-- Greatest cumulative volume per dump file and contract.
SELECT file_id, source_date, substring(symbol, 1, 2) AS product, symbol, max(volume) AS max_volume
FROM futures_ticks GROUP BY file_id, source_date, symbol
