-- Contracts with more than 50,000 lots traded in a file.
SELECT file_id, symbol, max(volume) AS max_volume
FROM futures_ticks GROUP BY file_id, symbol HAVING max(volume) > 50000
