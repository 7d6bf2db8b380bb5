-- The incident star built from the two feed tables, as common table
-- expressions: the age, race and coordinate dimensions with dense ids in
-- their id order, the western and eastern fact rows, and the fact table.
la_parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(trim(vict_age), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(vict_age) AS INTEGER) END AS _age,
        CASE WHEN regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y') AS DATE) END AS _occ,
        CASE WHEN regexp_full_match(trim(crm_cd), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(crm_cd) AS INTEGER) END AS _crm_cd
    FROM la_crime_reports
),
nyc_parsed AS (
    SELECT
        *,
        CASE WHEN cmplnt_fr_dt IS NULL OR trim(cmplnt_fr_dt) = ''
             THEN CASE WHEN regexp_full_match(split_part(rpt_dt, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN CAST(try_strptime(split_part(rpt_dt, ' ', 1), '%m/%d/%Y') AS DATE) END
             ELSE CASE WHEN regexp_full_match(split_part(cmplnt_fr_dt, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN CAST(try_strptime(split_part(cmplnt_fr_dt, ' ', 1), '%m/%d/%Y') AS DATE) END
        END AS _occ,
        CASE WHEN trim(susp_race) = '' THEN 'N/A' ELSE susp_race END AS _susp_race
    FROM nyc_complaints
),
age_unknown AS (
    SELECT DISTINCT 'UNKNOWN' AS age_group, _age AS age
    FROM la_parsed
    WHERE vict_age LIKE '%-%' OR _age = 0
),
age_bands AS (
    SELECT
        CASE WHEN age BETWEEN 0 AND 17 THEN '<18'
             WHEN age BETWEEN 18 AND 24 THEN '18-24'
             WHEN age BETWEEN 25 AND 44 THEN '25-44'
             WHEN age BETWEEN 45 AND 64 THEN '45-64'
             WHEN age BETWEEN 65 AND 1000 THEN '<65' END AS age_group,
        age
    FROM (SELECT DISTINCT _age AS age FROM la_parsed
          WHERE vict_age IS NOT NULL AND vict_age NOT LIKE '%-%')
),
d_age_group AS (
    SELECT CAST(row_number() OVER (ORDER BY part, age NULLS LAST, age_group NULLS LAST) - 1 AS BIGINT) AS id,
           age_group, age
    FROM (SELECT 0 AS part, age_group, age FROM age_unknown
          UNION ALL
          SELECT 1 AS part, age_group, age FROM age_bands)
),
d_race_type AS (
    SELECT CAST(row_number() OVER (ORDER BY race NULLS LAST) - 1 AS BIGINT) AS id, race
    FROM (SELECT DISTINCT CASE WHEN trim(susp_race) = '' THEN 'N/A' ELSE susp_race END AS race
          FROM nyc_complaints WHERE susp_race IS NOT NULL)
),
d_coordinates AS (
    SELECT CAST(row_number() OVER (ORDER BY latitude NULLS LAST, longitude NULLS LAST, lat_lon NULLS LAST) - 1 AS BIGINT) AS id,
           latitude, longitude, lat_lon
    FROM (SELECT DISTINCT latitude, longitude, lat_lon FROM nyc_complaints)
),
age_band_ids AS (
    SELECT age_group, min(id) AS id FROM d_age_group GROUP BY age_group
),
fact_la_rows AS (
    SELECT DISTINCT
        'LAX' AS crime_location,
        l._occ AS rpt_date_of_crime,
        l._crm_cd AS crime_code,
        l.crm_cd_desc AS crime_desc,
        CAST(6 AS BIGINT) AS suspect_race_id,
        CAST(1 AS BIGINT) AS suspect_age_id,
        CASE WHEN l._age IS NULL THEN CAST(1 AS BIGINT) ELSE ag.id END AS vic_age_id,
        COALESCE(rt.id, CAST(6 AS BIGINT)) AS vic_race_id,
        l.area_name AS area_or_boro,
        l.premis_desc AS premis_desc,
        COALESCE(loc.id, CAST(-1 AS BIGINT)) AS location_id
    FROM la_parsed l
    LEFT JOIN (SELECT id, substring(race, 1, 1) AS race FROM d_race_type) rt ON rt.race = l.vict_descent
    LEFT JOIN d_age_group ag ON ag.age = l._age
    LEFT JOIN d_coordinates loc ON loc.latitude = l.lat AND loc.longitude = l.lon
),
fact_nyc_rows AS (
    SELECT DISTINCT
        'NYC' AS crime_location,
        s._occ AS rpt_date_of_crime,
        s.pd_cd AS crime_code,
        s.pd_desc AS crime_desc,
        rs.id AS suspect_race_id,
        COALESCE(sa.id, CAST(0 AS BIGINT)) AS suspect_age_id,
        COALESCE(va.id, CAST(0 AS BIGINT)) AS vic_age_id,
        rv.id AS vic_race_id,
        s.boro_nm AS area_or_boro,
        s.prem_typ_desc AS premis_desc,
        loc.id AS location_id
    FROM nyc_parsed s
    LEFT JOIN d_race_type rs ON rs.race = s._susp_race
    LEFT JOIN d_race_type rv ON rv.race = s.vic_race
    LEFT JOIN age_band_ids sa ON sa.age_group = s.susp_age_group
    LEFT JOIN age_band_ids va ON va.age_group = s.vic_age_group
    LEFT JOIN d_coordinates loc ON loc.lat_lon = s.lat_lon
),
f_crime_data AS (
    SELECT CAST(row_number() OVER (ORDER BY crime_location NULLS LAST, rpt_date_of_crime NULLS LAST,
                crime_code NULLS LAST, crime_desc NULLS LAST, suspect_race_id NULLS LAST,
                suspect_age_id NULLS LAST, vic_age_id NULLS LAST, vic_race_id NULLS LAST,
                area_or_boro NULLS LAST, premis_desc NULLS LAST, location_id NULLS LAST) - 1 AS BIGINT) AS id,
           *
    FROM (SELECT * FROM fact_la_rows UNION ALL SELECT * FROM fact_nyc_rows)
)
