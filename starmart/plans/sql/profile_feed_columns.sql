WITH la_text AS (SELECT COLUMNS(*)::VARCHAR FROM la_crime_reports),
     nyc_text AS (SELECT COLUMNS(*)::VARCHAR FROM nyc_complaints),
     zip_text AS (SELECT COLUMNS(*)::VARCHAR FROM zip_places),
     la_long AS (SELECT column_nm, v FROM la_text UNPIVOT INCLUDE NULLS (v FOR column_nm IN (COLUMNS(*)))),
     nyc_long AS (SELECT column_nm, v FROM nyc_text UNPIVOT INCLUDE NULLS (v FOR column_nm IN (COLUMNS(*)))),
     zip_long AS (SELECT column_nm, v FROM zip_text UNPIVOT INCLUDE NULLS (v FOR column_nm IN (COLUMNS(*))))
SELECT table_nm, column_nm,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(v) = '') AS BIGINT) AS blank_count,
       CAST(count(DISTINCT v) AS BIGINT) AS distinct_count
FROM (
    SELECT 'la_crime_reports' AS table_nm, column_nm, v FROM la_long
    UNION ALL SELECT 'nyc_complaints', column_nm, v FROM nyc_long
    UNION ALL SELECT 'zip_places', column_nm, v FROM zip_long
)
GROUP BY table_nm, column_nm
