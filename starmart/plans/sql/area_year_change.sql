-- with: star_tables
SELECT crime_location, area_or_boro, CAST(year AS INTEGER) AS year, total,
       CAST(CASE WHEN lag(year) OVER w = year - 1 THEN total - lag(total) OVER w END AS BIGINT) AS change
FROM (
    SELECT crime_location, area_or_boro, year(rpt_date_of_crime) AS year, CAST(count(*) AS BIGINT) AS total
    FROM f_crime_data
    WHERE rpt_date_of_crime IS NOT NULL
    GROUP BY crime_location, area_or_boro, year(rpt_date_of_crime)
)
WINDOW w AS (PARTITION BY crime_location, area_or_boro ORDER BY year)
