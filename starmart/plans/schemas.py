"""Column layouts of the delivered feeds and of the incident star.

Feed fields bind by position, so the order below is the order of the
delivered files.  Columns are text unless a type is given.
"""

from __future__ import annotations

from pyspark.sql import types as T

# western-city crime report feed, 28 fields in file order
LA_COLUMNS = [
    ("dr_no", "string"),
    ("date_rptd", "string"),
    ("date_occ", "string"),
    ("time_occ", "string"),
    ("area", "string"),
    ("area_name", "string"),
    ("rpt_dist_no", "string"),
    ("part_1_2", "decimal(18,0)"),
    ("crm_cd", "string"),
    ("crm_cd_desc", "string"),
    ("mocodes", "string"),
    ("vict_age", "string"),
    ("vict_sex", "string"),
    ("vict_descent", "string"),
    ("premis_cd", "string"),
    ("premis_desc", "string"),
    ("weapon_used_cd", "string"),
    ("weapon_desc", "string"),
    ("status", "string"),
    ("status_desc", "string"),
    ("crm_cd_1", "string"),
    ("crm_cd_2", "string"),
    ("crm_cd_3", "string"),
    ("crm_cd_4", "string"),
    ("location", "string"),
    ("cross_street", "string"),
    ("lat", "string"),
    ("lon", "string"),
]

# eastern-city complaint feed, 35 fields in file order
NYC_COLUMNS = [
    ("cmplnt_num", "decimal(18,0)"),
    ("cmplnt_fr_dt", "string"),
    ("cmplnt_fr_tm", "string"),
    ("cmplnt_to_dt", "string"),
    ("cmplnt_to_tm", "string"),
    ("addr_pct_cd", "int"),
    ("rpt_dt", "string"),
    ("ky_cd", "decimal(18,0)"),
    ("ofns_desc", "string"),
    ("pd_cd", "int"),
    ("pd_desc", "string"),
    ("crm_atpt_cptd_cd", "string"),
    ("law_cat_cd", "string"),
    ("boro_nm", "string"),
    ("loc_of_occur_desc", "string"),
    ("prem_typ_desc", "string"),
    ("juris_desc", "string"),
    ("jurisdiction_code", "int"),
    ("parks_nm", "string"),
    ("hadevelopt", "string"),
    ("housing_psa", "string"),
    ("x_coord_cd", "decimal(18,0)"),
    ("y_coord_cd", "decimal(18,0)"),
    ("susp_age_group", "string"),
    ("susp_race", "string"),
    ("susp_sex", "string"),
    ("transit_district", "decimal(18,0)"),
    ("latitude", "string"),
    ("longitude", "string"),
    ("lat_lon", "string"),
    ("patrol_boro", "string"),
    ("station_name", "string"),
    ("vic_age_group", "string"),
    ("vic_race", "string"),
    ("vic_sex", "string"),
]

# ZIP code list, 8 semicolon-separated fields in file order
ZIP_COLUMNS = [
    ("zip", "string"),
    ("city", "string"),
    ("state", "string"),
    ("latitude", "string"),
    ("longitude", "string"),
    ("timezone", "int"),
    ("dst", "int"),
    ("geopoint", "string"),
]

FACT_COLUMNS = [
    ("crime_location", "string"),
    ("rpt_date_of_crime", "date"),
    ("crime_code", "int"),
    ("crime_desc", "string"),
    ("suspect_race_id", "bigint"),
    ("suspect_age_id", "bigint"),
    ("vic_age_id", "bigint"),
    ("vic_race_id", "bigint"),
    ("area_or_boro", "string"),
    ("premis_desc", "string"),
    ("location_id", "bigint"),
]

DIMENSION_COLUMNS = {
    "d_age_group": [("age_group", "string"), ("age", "int")],
    "d_area": [("area_cd", "string"), ("area_name", "string")],
    "d_coordinates": [("latitude", "string"), ("longitude", "string"), ("lat_lon", "string")],
    "d_gender_type": [("gender", "string"), ("gender_desc", "string")],
    "d_jurisdiction": [("juris_cd", "int"), ("juris_desc", "string")],
    "d_race_type": [("race", "string")],
    "d_us_cities": [
        ("city", "string"),
        ("state", "string"),
        ("zip", "string"),
        ("lat", "string"),
        ("lon", "string"),
    ],
}

STAGING_TABLES = {
    "staging_la_crime": LA_COLUMNS,
    "staging_nyc_crime": NYC_COLUMNS,
    "staging_us_cities": ZIP_COLUMNS,
}

DIMENSION_TABLES = list(DIMENSION_COLUMNS)
FACT_TABLE = "f_crime_data"
STAR_TABLES = [*DIMENSION_TABLES, FACT_TABLE]
ALL_TABLES = [*STAR_TABLES, *STAGING_TABLES]

# declared text limits, checked in UTF-8 bytes
MAX_LENGTHS = [
    ("d_age_group", "age_group", 10),
    ("d_area", "area_cd", 3),
    ("d_area", "area_name", 50),
    ("d_coordinates", "lat_lon", 60),
    ("d_gender_type", "gender", 1),
    ("d_gender_type", "gender_desc", 20),
    ("d_jurisdiction", "juris_desc", 100),
    ("d_race_type", "race", 50),
    ("d_us_cities", "city", 100),
    ("d_us_cities", "state", 2),
    ("d_us_cities", "zip", 5),
    ("f_crime_data", "crime_location", 3),
    ("f_crime_data", "crime_desc", 100),
    ("f_crime_data", "area_or_boro", 50),
    ("f_crime_data", "premis_desc", 100),
]


def ddl(columns) -> str:
    """Spark DDL string for a column list."""
    return ", ".join(f"{name} {typ}" for name, typ in columns)


def struct(columns) -> T.StructType:
    """StructType for a column list."""
    return T._parse_datatype_string(ddl(columns))


def table_columns(name: str) -> list[tuple[str, str]]:
    """Columns of a staging or star table, ids first."""
    if name in STAGING_TABLES:
        return STAGING_TABLES[name]
    if name in DIMENSION_COLUMNS:
        return [("id", "bigint"), *DIMENSION_COLUMNS[name]]
    if name == FACT_TABLE:
        return [("id", "bigint"), *FACT_COLUMNS]
    raise KeyError(name)
