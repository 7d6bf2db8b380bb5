-- with: star_tables
SELECT latitude, longitude, cnt
FROM (SELECT latitude, longitude,
             CAST(count(*) OVER (PARTITION BY latitude, longitude) AS BIGINT) AS cnt
      FROM d_coordinates)
WHERE cnt > 1
