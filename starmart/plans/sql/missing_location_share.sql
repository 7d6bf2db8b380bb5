-- with: star_tables
SELECT crime_location, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE plat IS NULL OR plon IS NULL OR (plat = 0 AND plon = 0)) AS BIGINT) AS ungeocoded
FROM (
    SELECT 'LAX' AS crime_location, year(_occ) AS year,
           CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS plat,
           CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lon) AS DOUBLE) END AS plon
    FROM la_parsed
    UNION ALL
    SELECT 'NYC', year(_occ),
           CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(latitude) AS DOUBLE) END,
           CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(longitude) AS DOUBLE) END
    FROM nyc_parsed
)
GROUP BY crime_location, year
