-- Two-sided quotes of active contracts that jump through the previous opposite quote.
WITH t AS (SELECT DISTINCT ON (file_id, seq) * FROM futures_ticks ORDER BY file_id, seq),
     act AS (SELECT file_id, symbol FROM futures_ticks GROUP BY file_id, symbol HAVING max(volume) > 50000),
     q AS (SELECT t.* FROM t JOIN act USING (file_id, symbol) WHERE bp0 > 0 AND ap0 > 0),
     l AS (SELECT *, lag(local_time) OVER w AS plt, lag(bp0) OVER w AS pb, lag(ap0) OVER w AS pa
           FROM q WINDOW w AS (PARTITION BY file_id, symbol ORDER BY seq)),
     j AS (SELECT *, plt IS NOT NULL AND local_time - plt < 60000000000 AS c FROM l)
SELECT file_id, source_date, seq, symbol, local_time,
       CASE WHEN c AND bp0 > pa THEN bp0 - pa END AS up, CASE WHEN c AND ap0 < pb THEN pb - ap0 END AS down
FROM j WHERE c AND (bp0 > pa OR ap0 < pb)
