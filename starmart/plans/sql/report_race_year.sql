-- with: star_tables
SELECT CAST(count(*) AS BIGINT) AS total, f.suspect_race_id, r.race AS suspect_race,
       strftime(f.rpt_date_of_crime, '%Y') AS year
FROM f_crime_data f
LEFT JOIN d_race_type r ON r.id = f.suspect_race_id
WHERE f.crime_location = 'NYC' AND f.rpt_date_of_crime BETWEEN DATE '2012-01-01' AND DATE '2012-12-31'
GROUP BY f.suspect_race_id, r.race, strftime(f.rpt_date_of_crime, '%Y')
