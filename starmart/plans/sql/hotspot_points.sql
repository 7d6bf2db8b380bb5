SELECT crime_location, CAST(rnk AS INTEGER) AS rank, latitude, longitude, total
FROM (
    SELECT *, row_number() OVER (PARTITION BY crime_location ORDER BY total DESC, latitude, longitude) AS rnk
    FROM (
        SELECT crime_location, latitude, longitude, CAST(count(*) AS BIGINT) AS total
        FROM (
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
        GROUP BY crime_location, latitude, longitude
    )
)
WHERE rnk <= 10
