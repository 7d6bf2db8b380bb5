SELECT DISTINCT CASE WHEN trim(susp_race) = '' THEN 'N/A' ELSE susp_race END AS susp_race
FROM nyc_complaints WHERE susp_race IS NOT NULL
