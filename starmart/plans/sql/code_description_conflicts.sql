SELECT column_nm, code, CAST(descriptions AS BIGINT) AS descriptions, CAST(total AS BIGINT) AS total FROM (
    SELECT 'crm_cd' AS column_nm, crm_cd AS code, count(DISTINCT crm_cd_desc) AS descriptions, count(*) AS total
    FROM la_crime_reports WHERE crm_cd IS NOT NULL GROUP BY crm_cd
    UNION ALL
    SELECT 'pd_cd', CAST(pd_cd AS VARCHAR), count(DISTINCT pd_desc), count(*)
    FROM nyc_complaints WHERE pd_cd IS NOT NULL GROUP BY pd_cd
    UNION ALL
    SELECT 'ky_cd', CAST(ky_cd AS VARCHAR), count(DISTINCT ofns_desc), count(*)
    FROM nyc_complaints WHERE ky_cd IS NOT NULL GROUP BY ky_cd
)
WHERE descriptions >= 2
