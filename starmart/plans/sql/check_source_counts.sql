-- with: star_tables
SELECT CAST(count(*) AS BIGINT) AS total, crime_location FROM f_crime_data GROUP BY crime_location
