SELECT crime_location,
       CASE WHEN lag < 0 THEN 'negative'
            WHEN lag = 0 THEN '0'
            WHEN lag BETWEEN 1 AND 7 THEN '1-7'
            WHEN lag BETWEEN 8 AND 30 THEN '8-30'
            WHEN lag BETWEEN 31 AND 365 THEN '31-365'
            ELSE 'over 365' END AS lag_bucket,
       CAST(count(*) AS BIGINT) AS total
FROM (
    SELECT crime_location, reported - occurred AS lag
    FROM (
        SELECT 'LAX' AS crime_location,
               CASE WHEN regexp_full_match(split_part(date_rptd, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y') AS DATE) END AS reported,
               CASE WHEN regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y') AS DATE) END AS occurred
        FROM la_crime_reports
        UNION ALL
        SELECT 'NYC',
               CASE WHEN regexp_full_match(split_part(rpt_dt, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(split_part(rpt_dt, ' ', 1), '%m/%d/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(split_part(cmplnt_fr_dt, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(split_part(cmplnt_fr_dt, ' ', 1), '%m/%d/%Y') AS DATE) END
        FROM nyc_complaints
    )
    WHERE reported IS NOT NULL AND occurred IS NOT NULL
)
GROUP BY ALL
