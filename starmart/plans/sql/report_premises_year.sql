-- with: star_tables
SELECT crime_location, premis_desc, strftime(rpt_date_of_crime, '%Y') AS year, CAST(count(*) AS BIGINT) AS total
FROM f_crime_data
GROUP BY crime_location, premis_desc, strftime(rpt_date_of_crime, '%Y')
