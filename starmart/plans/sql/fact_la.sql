-- with: star_tables
SELECT * FROM fact_la_rows
