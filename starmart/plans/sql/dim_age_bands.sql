-- with: star_tables
SELECT age_group, age FROM age_bands
