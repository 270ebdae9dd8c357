-- Landing files that are real dumps on or after their market's first date.
WITH f AS (SELECT *, CASE WHEN regexp_matches(substring(file_name, 1, 8), '^2[0-9]{7}$')
                          THEN try_strptime(substring(file_name, 1, 8), '%Y%m%d')::DATE END AS d FROM landing_files)
SELECT file_id, market, file_name, d AS source_date FROM f
WHERE (market = 'SHFE' AND d >= DATE '2016-05-01' AND coalesce(has_metadata, false))
   OR (market = 'KRX' AND d >= DATE '2017-01-01')
