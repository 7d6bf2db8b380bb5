SELECT zip, CAST(sum(n) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT zip, city, state, latitude, longitude, timezone, dst, geopoint, count(*) AS n
      FROM zip_places GROUP BY ALL)
GROUP BY zip
HAVING sum(n) > 1
