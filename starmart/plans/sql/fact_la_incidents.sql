-- with: star_tables
SELECT
    l.dr_no AS incident_no,
    l._occ AS occurred_on,
    l._crm_cd AS crime_code,
    l.crm_cd_desc AS crime_desc,
    CASE WHEN l._age IS NULL OR l._age <= 0 THEN 'UNKNOWN'
         WHEN l._age >= 65 THEN '65+'
         WHEN l._age BETWEEN 1 AND 17 THEN '<18'
         WHEN l._age BETWEEN 18 AND 24 THEN '18-24'
         WHEN l._age BETWEEN 25 AND 44 THEN '25-44'
         WHEN l._age BETWEEN 45 AND 64 THEN '45-64' END AS victim_age_group,
    d.descent_desc AS victim_descent,
    l.area_name,
    l.premis_desc,
    CASE WHEN p.plat IS NOT NULL AND p.plon IS NOT NULL AND NOT (p.plat = 0 AND p.plon = 0) THEN p.plat END AS latitude,
    CASE WHEN p.plat IS NOT NULL AND p.plon IS NOT NULL AND NOT (p.plat = 0 AND p.plon = 0) THEN p.plon END AS longitude
FROM la_parsed l
CROSS JOIN LATERAL (
    SELECT
        CASE WHEN regexp_full_match(trim(l.lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(l.lat) AS DOUBLE) END AS plat,
        CASE WHEN regexp_full_match(trim(l.lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(l.lon) AS DOUBLE) END AS plon
) p
LEFT JOIN descent_codes d ON d.descent_code = l.vict_descent
