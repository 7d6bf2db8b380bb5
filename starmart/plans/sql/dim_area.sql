-- with: dim_other_tables
SELECT id, area_cd, area_name FROM d_area
