-- with: star_tables
SELECT * FROM f_crime_data
