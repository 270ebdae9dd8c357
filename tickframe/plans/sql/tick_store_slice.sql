-- Distinct futures ticks of the trading dates 2024-04-08 to 2024-04-12.
SELECT DISTINCT ON (file_id, seq) * FROM futures_ticks
WHERE source_date BETWEEN DATE '2024-04-08' AND DATE '2024-04-12' ORDER BY file_id, seq
