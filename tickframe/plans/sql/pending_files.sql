-- Eligible dump files whose tick store entry is missing or incomplete.
SELECT file_id, market, source_date FROM ({eligible_landing_files}) e
WHERE file_id NOT IN (SELECT file_id FROM store_manifest WHERE store = 'md' AND complete)
