-- with: star_tables
SELECT id, age_group, age FROM d_age_group
