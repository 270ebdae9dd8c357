-- Complete, partial or missing, per eligible file and each store it feeds.
WITH e AS ({eligible_landing_files}),
     feeds(store, market) AS (VALUES ('md', 'SHFE'), ('md', 'KRX'), ('panel', 'SHFE'), ('tick_report', 'SHFE'), ('enriched', 'KRX')),
     m AS (SELECT store, file_id, bool_or(complete) AS done, max(written_at) AS last_written FROM store_manifest GROUP BY ALL)
SELECT e.file_id, e.market, e.source_date, f.store,
       CASE WHEN m.done THEN 'complete' WHEN m.done IS NOT NULL THEN 'partial' ELSE 'missing' END AS status,
       m.last_written
FROM e JOIN feeds f USING (market) LEFT JOIN m ON m.store = f.store AND m.file_id = e.file_id
