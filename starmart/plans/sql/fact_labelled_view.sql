-- with: star_tables
SELECT f.crime_location, f.rpt_date_of_crime, f.crime_code, f.crime_desc,
       rs.race AS suspect_race, sa.age_group AS suspect_age_group,
       rv.race AS vic_race, va.age_group AS vic_age_group, va.age AS vic_age,
       f.area_or_boro, f.premis_desc, c.latitude, c.longitude, c.lat_lon
FROM f_crime_data f
LEFT JOIN d_race_type rs ON rs.id = f.suspect_race_id
LEFT JOIN d_race_type rv ON rv.id = f.vic_race_id
LEFT JOIN d_age_group sa ON sa.id = f.suspect_age_id
LEFT JOIN d_age_group va ON va.id = f.vic_age_id
LEFT JOIN d_coordinates c ON c.id = f.location_id
