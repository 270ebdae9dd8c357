-- Option ticks of each file's nearest expiry after its trading date.
WITH t AS (SELECT DISTINCT ON (file_id, seq) * FROM option_ticks ORDER BY file_id, seq),
     o AS (SELECT * FROM t WHERE kind IN ('C', 'P')),
     f AS (SELECT file_id, min(expiry) AS fx FROM o WHERE expiry > source_date GROUP BY file_id)
SELECT o.file_id, seq, source_date, symbol, kind, strike, expiry, bp0, bz0, ap0, az0, last, lastsize, local_time
FROM o JOIN f ON o.file_id = f.file_id AND o.expiry = f.fx
