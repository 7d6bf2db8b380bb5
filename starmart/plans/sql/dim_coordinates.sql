-- with: star_tables
SELECT id, latitude, longitude, lat_lon FROM d_coordinates
