-- with: dim_other_tables
SELECT id, city, state, zip, lat, lon FROM d_us_cities
