SELECT susp_sex, vic_sex, prem_typ_desc, CAST(count(DISTINCT cmplnt_num) AS BIGINT) AS complaints
FROM nyc_complaints
GROUP BY susp_sex, vic_sex, prem_typ_desc
