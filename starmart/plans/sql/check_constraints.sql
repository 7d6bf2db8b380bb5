-- with: star_tables, dim_other_tables
SELECT table_nm, rule, column_nm, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'd_age_group' AS table_nm, 'not_null' AS rule, 'id' AS column_nm, count(*) FILTER (WHERE id IS NULL) AS violations FROM d_age_group
    UNION ALL SELECT 'd_age_group', 'unique', 'id', COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM d_age_group WHERE id IS NOT NULL GROUP BY id)
    UNION ALL SELECT 'd_age_group', 'max_length', 'age_group', count(*) FILTER (WHERE strlen(age_group) > 10) FROM d_age_group
    UNION ALL SELECT 'd_area', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM d_area
    UNION ALL SELECT 'd_area', 'unique', 'id', COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM d_area WHERE id IS NOT NULL GROUP BY id)
    UNION ALL SELECT 'd_area', 'max_length', 'area_cd', count(*) FILTER (WHERE strlen(area_cd) > 3) FROM d_area
    UNION ALL SELECT 'd_area', 'max_length', 'area_name', count(*) FILTER (WHERE strlen(area_name) > 50) FROM d_area
    UNION ALL SELECT 'd_coordinates', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM d_coordinates
    UNION ALL SELECT 'd_coordinates', 'unique', 'id', COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM d_coordinates WHERE id IS NOT NULL GROUP BY id)
    UNION ALL SELECT 'd_coordinates', 'max_length', 'lat_lon', count(*) FILTER (WHERE strlen(lat_lon) > 60) FROM d_coordinates
    UNION ALL SELECT 'd_gender_type', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM d_gender_type
    UNION ALL SELECT 'd_gender_type', 'unique', 'id', COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM d_gender_type WHERE id IS NOT NULL GROUP BY id)
    UNION ALL SELECT 'd_gender_type', 'max_length', 'gender', count(*) FILTER (WHERE strlen(gender) > 1) FROM d_gender_type
    UNION ALL SELECT 'd_gender_type', 'max_length', 'gender_desc', count(*) FILTER (WHERE strlen(gender_desc) > 20) FROM d_gender_type
    UNION ALL SELECT 'd_jurisdiction', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM d_jurisdiction
    UNION ALL SELECT 'd_jurisdiction', 'unique', 'id', COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM d_jurisdiction WHERE id IS NOT NULL GROUP BY id)
    UNION ALL SELECT 'd_jurisdiction', 'max_length', 'juris_desc', count(*) FILTER (WHERE strlen(juris_desc) > 100) FROM d_jurisdiction
    UNION ALL SELECT 'd_race_type', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM d_race_type
    UNION ALL SELECT 'd_race_type', 'unique', 'id', COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM d_race_type WHERE id IS NOT NULL GROUP BY id)
    UNION ALL SELECT 'd_race_type', 'max_length', 'race', count(*) FILTER (WHERE strlen(race) > 50) FROM d_race_type
    UNION ALL SELECT 'd_us_cities', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM d_us_cities
    UNION ALL SELECT 'd_us_cities', 'unique', 'id', COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM d_us_cities WHERE id IS NOT NULL GROUP BY id)
    UNION ALL SELECT 'd_us_cities', 'max_length', 'city', count(*) FILTER (WHERE strlen(city) > 100) FROM d_us_cities
    UNION ALL SELECT 'd_us_cities', 'max_length', 'state', count(*) FILTER (WHERE strlen(state) > 2) FROM d_us_cities
    UNION ALL SELECT 'd_us_cities', 'max_length', 'zip', count(*) FILTER (WHERE strlen(zip) > 5) FROM d_us_cities
    UNION ALL SELECT 'f_crime_data', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM f_crime_data
    UNION ALL SELECT 'f_crime_data', 'unique', 'id', COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM f_crime_data WHERE id IS NOT NULL GROUP BY id)
    UNION ALL SELECT 'f_crime_data', 'max_length', 'crime_location', count(*) FILTER (WHERE strlen(crime_location) > 3) FROM f_crime_data
    UNION ALL SELECT 'f_crime_data', 'max_length', 'crime_desc', count(*) FILTER (WHERE strlen(crime_desc) > 100) FROM f_crime_data
    UNION ALL SELECT 'f_crime_data', 'max_length', 'area_or_boro', count(*) FILTER (WHERE strlen(area_or_boro) > 50) FROM f_crime_data
    UNION ALL SELECT 'f_crime_data', 'max_length', 'premis_desc', count(*) FILTER (WHERE strlen(premis_desc) > 100) FROM f_crime_data
)
