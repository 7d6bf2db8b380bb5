-- with: star_tables
SELECT
    CAST(cmplnt_num AS VARCHAR) AS incident_no,
    _occ AS occurred_on,
    pd_cd AS crime_code,
    pd_desc AS crime_desc,
    law_cat_cd AS offense_level,
    CASE WHEN trim(susp_race) = '' THEN NULL ELSE susp_race END AS suspect_race,
    CASE WHEN trim(vic_race) = '' THEN NULL ELSE vic_race END AS victim_race,
    CASE WHEN susp_age_group IN ('<18', '18-24', '25-44', '45-64', '65+') THEN susp_age_group ELSE 'UNKNOWN' END AS suspect_age_group,
    CASE WHEN vic_age_group IN ('<18', '18-24', '25-44', '45-64', '65+') THEN vic_age_group ELSE 'UNKNOWN' END AS victim_age_group,
    CASE WHEN trim(boro_nm) = '' THEN NULL ELSE boro_nm END AS borough,
    prem_typ_desc AS premis_desc,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude
FROM nyc_parsed
