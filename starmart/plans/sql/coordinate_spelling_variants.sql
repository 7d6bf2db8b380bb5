SELECT crime_location, plat AS latitude, plon AS longitude,
       CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS total
FROM (
    SELECT 'LAX' AS crime_location, plat, plon, lat, lon, '' AS lat_lon, count(*) AS n
    FROM (SELECT *,
                 CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lat) AS DECIMAL(12, 9)) END AS plat,
                 CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lon) AS DECIMAL(12, 9)) END AS plon
          FROM la_crime_reports)
    WHERE plat IS NOT NULL AND plon IS NOT NULL AND NOT (plat = 0 AND plon = 0)
    GROUP BY plat, plon, lat, lon
    UNION ALL
    SELECT 'NYC', plat, plon, latitude, longitude, lat_lon, count(*)
    FROM (SELECT *,
                 CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(latitude) AS DECIMAL(12, 9)) END AS plat,
                 CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(longitude) AS DECIMAL(12, 9)) END AS plon
          FROM nyc_complaints)
    WHERE plat IS NOT NULL AND plon IS NOT NULL AND lat_lon IS NOT NULL
    GROUP BY plat, plon, latitude, longitude, lat_lon
)
GROUP BY crime_location, plat, plon
HAVING count(*) >= 2
