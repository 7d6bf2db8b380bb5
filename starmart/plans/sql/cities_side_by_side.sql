-- with: star_tables
SELECT strftime(rpt_date_of_crime, '%Y') AS year,
       CAST(count(*) FILTER (WHERE crime_location = 'LAX') AS BIGINT) AS lax,
       CAST(count(*) FILTER (WHERE crime_location = 'NYC') AS BIGINT) AS nyc
FROM f_crime_data
WHERE rpt_date_of_crime IS NOT NULL
GROUP BY strftime(rpt_date_of_crime, '%Y')
