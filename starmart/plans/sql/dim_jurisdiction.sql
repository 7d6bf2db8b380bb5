-- with: dim_other_tables
SELECT id, juris_cd, juris_desc FROM d_jurisdiction
