-- The remaining four dimensions with dense ids in their id order.
d_area AS (
    SELECT CAST(row_number() OVER (ORDER BY area_cd NULLS LAST, area_name NULLS LAST) - 1 AS BIGINT) AS id,
           area_cd, area_name
    FROM (SELECT 'NYC' AS area_cd, boro_nm AS area_name FROM nyc_complaints WHERE boro_nm IS NOT NULL
          UNION
          SELECT 'LAX' AS area_cd, area_name FROM la_crime_reports)
),
d_gender_type AS (
    SELECT * FROM (VALUES (CAST(0 AS BIGINT), 'M', 'Male'),
                          (CAST(1 AS BIGINT), 'F', 'Female'),
                          (CAST(2 AS BIGINT), 'U', 'UNKNOWN')) AS g(id, gender, gender_desc)
),
d_jurisdiction AS (
    SELECT CAST(row_number() OVER (ORDER BY juris_cd NULLS LAST, juris_desc NULLS LAST) - 1 AS BIGINT) AS id,
           juris_cd, juris_desc
    FROM (SELECT DISTINCT jurisdiction_code AS juris_cd, juris_desc FROM nyc_complaints)
),
d_us_cities AS (
    SELECT CAST(row_number() OVER (ORDER BY city NULLS LAST, state NULLS LAST, zip NULLS LAST,
                lat NULLS LAST, lon NULLS LAST) - 1 AS BIGINT) AS id,
           city, state, zip, lat, lon
    FROM (SELECT DISTINCT city, state, zip, latitude AS lat, longitude AS lon FROM zip_places)
)
