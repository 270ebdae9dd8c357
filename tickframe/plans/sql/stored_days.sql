-- Dates with complete output per store.
WITH f AS (SELECT file_id, CASE WHEN regexp_matches(substring(file_name, 1, 8), '^2[0-9]{7}$')
                               THEN try_strptime(substring(file_name, 1, 8), '%Y%m%d')::DATE END AS d FROM landing_files)
SELECT m.store, f.d AS source_date, count(DISTINCT m.file_id) AS files
FROM store_manifest m JOIN f USING (file_id) WHERE m.complete AND f.d IS NOT NULL GROUP BY ALL
