SELECT CAST(row_number() OVER (ORDER BY latitude NULLS LAST, longitude NULLS LAST) - 1 AS BIGINT) AS id,
       latitude, longitude, '(' || latitude || ',' || longitude || ')' AS lat_lon
FROM (SELECT DISTINCT lat AS latitude, lon AS longitude FROM la_crime_reports)
