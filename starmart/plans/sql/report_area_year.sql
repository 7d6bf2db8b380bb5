-- with: star_tables
SELECT total, crime_location,
       CASE WHEN area_or_boro IS NULL OR trim(area_or_boro) = '' THEN 'N/A' ELSE area_or_boro END AS area_or_boro,
       year
FROM (
    SELECT CAST(count(*) AS BIGINT) AS total, crime_location, area_or_boro,
           strftime(rpt_date_of_crime, '%Y') AS year
    FROM f_crime_data
    WHERE rpt_date_of_crime BETWEEN DATE '2014-01-01' AND DATE '2016-12-31'
    GROUP BY crime_location, area_or_boro, strftime(rpt_date_of_crime, '%Y')
)
ORDER BY year, total
