-- Traded option lots and value per file, expiry, strike and kind.
WITH s AS (SELECT file_id, symbol, expiry, strike, kind, max(volume) AS lots, max(turnover) AS value
           FROM option_ticks WHERE kind IN ('C', 'P') GROUP BY ALL)
SELECT file_id, expiry, strike, kind, count(DISTINCT symbol) AS symbols, sum(lots) AS lots, sum(value) AS value
FROM s GROUP BY ALL
