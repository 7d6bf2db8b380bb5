-- with: star_tables
SELECT CAST(count(*) AS BIGINT) AS total, crime_desc, strftime(rpt_date_of_crime, '%Y') AS year
FROM f_crime_data
WHERE crime_location = 'LAX' AND rpt_date_of_crime BETWEEN DATE '2017-01-01' AND DATE '2018-12-31'
GROUP BY crime_desc, strftime(rpt_date_of_crime, '%Y')
ORDER BY year, total
