SELECT
    dr_no,
    CASE WHEN regexp_full_match(trim(date_rptd), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(trim(date_rptd), '%m/%d/%Y')
         WHEN regexp_full_match(trim(date_rptd), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
         THEN try_strptime(trim(date_rptd), '%m/%d/%Y %I:%M:%S %p') END AS reported_at,
    CASE WHEN regexp_full_match(trim(date_occ), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(trim(date_occ), '%m/%d/%Y')
         WHEN regexp_full_match(trim(date_occ), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
         THEN try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p') END AS occurred_at
FROM la_crime_reports
