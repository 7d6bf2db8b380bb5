-- with: star_tables
SELECT 'LAX' AS crime_location,
       (SELECT CAST(count(*) AS BIGINT) FROM la_crime_reports) AS staged_rows,
       (SELECT CAST(count(DISTINCT dr_no) AS BIGINT) FROM la_crime_reports) AS incidents,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_la_rows) AS fact_rows
UNION ALL
SELECT 'NYC',
       (SELECT CAST(count(*) AS BIGINT) FROM nyc_complaints),
       (SELECT CAST(count(DISTINCT cmplnt_num) AS BIGINT) FROM nyc_complaints),
       (SELECT CAST(count(*) AS BIGINT) FROM fact_nyc_rows)
