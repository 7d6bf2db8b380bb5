SELECT table_nm, column_nm,
       CAST(count(*) FILTER (WHERE x IS NULL OR trim(x) = '') AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE NOT (x IS NULL OR trim(x) = '') AND d IS NULL) AS BIGINT) AS unreadable,
       CAST(count(*) FILTER (WHERE d IS NOT NULL) AS BIGINT) AS readable,
       min(d) AS min_date,
       max(d) AS max_date
FROM (
    SELECT table_nm, column_nm, x,
           CASE WHEN regexp_full_match(split_part(x, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(split_part(x, ' ', 1), '%m/%d/%Y') AS DATE) END AS d
    FROM (
        SELECT 'la_crime_reports' AS table_nm, 'date_rptd' AS column_nm, date_rptd AS x FROM la_crime_reports
        UNION ALL SELECT 'la_crime_reports', 'date_occ', date_occ FROM la_crime_reports
        UNION ALL SELECT 'nyc_complaints', 'cmplnt_fr_dt', cmplnt_fr_dt FROM nyc_complaints
        UNION ALL SELECT 'nyc_complaints', 'cmplnt_to_dt', cmplnt_to_dt FROM nyc_complaints
        UNION ALL SELECT 'nyc_complaints', 'rpt_dt', rpt_dt FROM nyc_complaints
    )
)
GROUP BY table_nm, column_nm
