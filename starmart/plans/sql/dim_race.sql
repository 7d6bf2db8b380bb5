-- with: star_tables
SELECT id, race FROM d_race_type
