-- with: star_tables, dim_other_tables
SELECT CAST(count(*) AS BIGINT) AS total, 'd_age_group' AS table_nm FROM d_age_group
UNION ALL SELECT CAST(count(*) AS BIGINT), 'd_area' FROM d_area
UNION ALL SELECT CAST(count(*) AS BIGINT), 'd_coordinates' FROM d_coordinates
UNION ALL SELECT CAST(count(*) AS BIGINT), 'd_gender_type' FROM d_gender_type
UNION ALL SELECT CAST(count(*) AS BIGINT), 'd_jurisdiction' FROM d_jurisdiction
UNION ALL SELECT CAST(count(*) AS BIGINT), 'd_race_type' FROM d_race_type
UNION ALL SELECT CAST(count(*) AS BIGINT), 'd_us_cities' FROM d_us_cities
UNION ALL SELECT CAST(count(*) AS BIGINT), 'f_crime_data' FROM f_crime_data
