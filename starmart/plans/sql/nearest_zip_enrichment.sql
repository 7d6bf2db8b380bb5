WITH points AS (
    SELECT DISTINCT crime_location, latitude, longitude, plat, plon FROM (
        SELECT 'LAX' AS crime_location, lat AS latitude, lon AS longitude,
               CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS plat,
               CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lon) AS DOUBLE) END AS plon
        FROM la_crime_reports
        UNION ALL
        SELECT 'NYC', latitude, longitude,
               CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(latitude) AS DOUBLE) END,
               CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(longitude) AS DOUBLE) END
        FROM nyc_complaints
    )
    WHERE plat IS NOT NULL AND plon IS NOT NULL AND NOT (plat = 0 AND plon = 0)
),
candidates AS (
    SELECT zip, city, state, clat, clon FROM (
        SELECT zip, city, state,
               CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS clat,
               CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS clon
        FROM zip_places
    )
    WHERE clat IS NOT NULL AND clon IS NOT NULL
),
pairs AS (
    SELECT p.crime_location, p.latitude, p.longitude, c.zip, c.city, c.state,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(c.clat - p.plat) / 2), 2)
               + cos(radians(p.plat)) * cos(radians(c.clat)) * pow(sin(radians(c.clon - p.plon) / 2), 2)))) AS distance_km
    FROM points p CROSS JOIN candidates c
),
ranked AS (
    SELECT *, min(distance_km) OVER (PARTITION BY crime_location, latitude, longitude) AS best
    FROM pairs
)
SELECT crime_location, latitude, longitude, zip, city, state, distance_km
FROM (
    SELECT *, row_number() OVER (PARTITION BY crime_location, latitude, longitude
                                 ORDER BY zip, city, state, distance_km) AS rn
    FROM ranked
    WHERE distance_km <= best + 1e-9
)
WHERE rn = 1
