-- with: star_tables
SELECT * FROM fact_nyc_rows
