-- with: star_tables
SELECT crime_location, CAST(date_trunc('month', rpt_date_of_crime) AS DATE) AS month, CAST(count(*) AS BIGINT) AS total
FROM f_crime_data
GROUP BY crime_location, CAST(date_trunc('month', rpt_date_of_crime) AS DATE)
