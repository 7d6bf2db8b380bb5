"""Fact builders of the incident star.

``fact_la`` and ``fact_nyc`` reproduce the star's load rules exactly,
including their known quirks: look-alike incidents merge under ``DISTINCT``
and text lookups can multiply rows.  ``la_incidents`` and ``nyc_incidents``
are the analysis views that keep one row per delivered line instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    blank_to_null,
    double_or_null,
    int_or_null,
    is_blank,
    mdy_date,
    mdy_or_fallback,
)
from starmart.operators.keys import surrogate_key
from starmart.operators.lookups import ids_by_prefix, lookup, lowest_id_per
from starmart.plans.dimensions import NOT_AVAILABLE, victim_age
from starmart.plans.schemas import FACT_COLUMNS

FACT_NAMES = [name for name, _ in FACT_COLUMNS]

# ids the western load writes as constants: suspect race, suspect age and the
# fallbacks for a missing victim age and an unmatched descent
LA_SUSPECT_RACE_ID = 6
LA_SUSPECT_AGE_ID = 1
LA_NULL_AGE_ID = 1
LA_UNMATCHED_RACE_ID = 6
LA_UNMATCHED_LOCATION_ID = -1
NYC_UNMATCHED_AGE_ID = 0


def fact_la(la: DataFrame, race: DataFrame, age: DataFrame, coords: DataFrame) -> DataFrame:
    """Western fact rows: descent by first letter, age by value, point by text."""
    rows = la.select(
        mdy_date("date_occ").alias("rpt_date_of_crime"),
        int_or_null("crm_cd").alias("crime_code"),
        F.col("crm_cd_desc").alias("crime_desc"),
        victim_age().alias("_age"),
        "vict_descent",
        F.col("area_name").alias("area_or_boro"),
        "premis_desc",
        "lat",
        "lon",
    )
    rows = lookup(rows, ids_by_prefix(race, "race", 1), [(F.col("vict_descent"), "race")], {"id": "_race_id"})
    rows = lookup(rows, age, [(F.col("_age"), "age")], {"id": "_age_id"})
    rows = lookup(
        rows,
        coords,
        [(F.col("lat"), "latitude"), (F.col("lon"), "longitude")],
        {"id": "_loc_id"},
    )
    return rows.select(
        F.lit("LAX").alias("crime_location"),
        "rpt_date_of_crime",
        "crime_code",
        "crime_desc",
        F.lit(LA_SUSPECT_RACE_ID).cast("long").alias("suspect_race_id"),
        F.lit(LA_SUSPECT_AGE_ID).cast("long").alias("suspect_age_id"),
        F.when(F.col("_age").isNull(), F.lit(LA_NULL_AGE_ID).cast("long"))
        .otherwise(F.col("_age_id"))
        .alias("vic_age_id"),
        F.coalesce("_race_id", F.lit(LA_UNMATCHED_RACE_ID).cast("long")).alias("vic_race_id"),
        "area_or_boro",
        "premis_desc",
        F.coalesce("_loc_id", F.lit(LA_UNMATCHED_LOCATION_ID).cast("long")).alias("location_id"),
    ).distinct()


def fact_nyc(nyc: DataFrame, race: DataFrame, age: DataFrame, coords: DataFrame) -> DataFrame:
    """Eastern fact rows: races by label, age bands by lowest id, point by text."""
    rows = nyc.select(
        mdy_or_fallback("cmplnt_fr_dt", "rpt_dt").alias("rpt_date_of_crime"),
        F.col("pd_cd").alias("crime_code"),
        F.col("pd_desc").alias("crime_desc"),
        F.when(is_blank("susp_race"), F.lit(NOT_AVAILABLE))
        .otherwise(F.col("susp_race"))
        .alias("_susp_race"),
        "susp_age_group",
        "vic_age_group",
        "vic_race",
        F.col("boro_nm").alias("area_or_boro"),
        F.col("prem_typ_desc").alias("premis_desc"),
        "lat_lon",
    )
    bands = lowest_id_per(age, "age_group")
    rows = lookup(rows, race, [(F.col("_susp_race"), "race")], {"id": "_susp_race_id"})
    rows = lookup(rows, race, [(F.col("vic_race"), "race")], {"id": "_vic_race_id"})
    rows = lookup(rows, bands, [(F.col("susp_age_group"), "age_group")], {"id": "_susp_age_id"})
    rows = lookup(rows, bands, [(F.col("vic_age_group"), "age_group")], {"id": "_vic_age_id"})
    rows = lookup(rows, coords, [(F.col("lat_lon"), "lat_lon")], {"id": "_loc_id"})
    return rows.select(
        F.lit("NYC").alias("crime_location"),
        "rpt_date_of_crime",
        "crime_code",
        "crime_desc",
        F.col("_susp_race_id").alias("suspect_race_id"),
        F.coalesce("_susp_age_id", F.lit(NYC_UNMATCHED_AGE_ID).cast("long")).alias("suspect_age_id"),
        F.coalesce("_vic_age_id", F.lit(NYC_UNMATCHED_AGE_ID).cast("long")).alias("vic_age_id"),
        F.col("_vic_race_id").alias("vic_race_id"),
        "area_or_boro",
        "premis_desc",
        F.col("_loc_id").alias("location_id"),
    ).distinct()


def fact_crime(la_rows: DataFrame, nyc_rows: DataFrame) -> DataFrame:
    """Both sources in one table, each row numbered in table column order."""
    return surrogate_key(la_rows.unionByName(nyc_rows), FACT_NAMES)


def build_fact(la: DataFrame, nyc: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The full incident fact from staged rows and built dimensions."""
    race, age, coords = dims["d_race_type"], dims["d_age_group"], dims["d_coordinates"]
    return fact_crime(fact_la(la, race, age, coords), fact_nyc(nyc, race, age, coords))


# victim age groups of the analysis views: inclusive bounds and label
INCIDENT_AGE_BANDS = [
    (1, 17, "<18"),
    (18, 24, "18-24"),
    (25, 44, "25-44"),
    (45, 64, "45-64"),
]
NYC_AGE_GROUPS = ["<18", "18-24", "25-44", "45-64", "65+"]


def usable_point(lat, lon):
    """Both coordinates as numbers, or both NULL when one is unreadable or both are 0."""
    la_, lo_ = double_or_null(lat), double_or_null(lon)
    usable = la_.isNotNull() & lo_.isNotNull() & ~((la_ == 0) & (lo_ == 0))
    return F.when(usable, la_), F.when(usable, lo_)


def victim_age_group() -> Column:
    """The western victim's age group; an age that is missing, 0 or negative is unknown."""
    age = victim_age()
    group = F.when(age.isNull() | (age <= 0), F.lit("UNKNOWN")).when(age >= 65, F.lit("65+"))
    for lo, hi, label in INCIDENT_AGE_BANDS:
        group = group.when(age.between(lo, hi), F.lit(label))
    return group


def complaint_age_group(column: str) -> Column:
    """An eastern age group as delivered, or unknown if it is not one of the known groups."""
    return F.when(F.col(column).isin(*NYC_AGE_GROUPS), F.col(column)).otherwise(F.lit("UNKNOWN"))


def la_incidents(la: DataFrame, descent_codes: DataFrame) -> DataFrame:
    """One analysis row per western report line, repeats kept."""
    lat, lon = usable_point("lat", "lon")
    rows = la.select(
        F.col("dr_no").alias("incident_no"),
        mdy_date("date_occ").alias("occurred_on"),
        int_or_null("crm_cd").alias("crime_code"),
        F.col("crm_cd_desc").alias("crime_desc"),
        victim_age_group().alias("victim_age_group"),
        "vict_descent",
        "area_name",
        "premis_desc",
        lat.alias("latitude"),
        lon.alias("longitude"),
    )
    rows = lookup(
        rows,
        descent_codes,
        [(F.col("vict_descent"), "descent_code")],
        {"descent_desc": "victim_descent"},
    )
    return rows.select(
        "incident_no",
        "occurred_on",
        "crime_code",
        "crime_desc",
        "victim_age_group",
        "victim_descent",
        "area_name",
        "premis_desc",
        "latitude",
        "longitude",
    )


def nyc_incidents(nyc: DataFrame) -> DataFrame:
    """One analysis row per eastern complaint line, suspect and victim alike."""
    return nyc.select(
        F.col("cmplnt_num").cast("string").alias("incident_no"),
        mdy_or_fallback("cmplnt_fr_dt", "rpt_dt").alias("occurred_on"),
        F.col("pd_cd").alias("crime_code"),
        F.col("pd_desc").alias("crime_desc"),
        F.col("law_cat_cd").alias("offense_level"),
        blank_to_null("susp_race").alias("suspect_race"),
        blank_to_null("vic_race").alias("victim_race"),
        complaint_age_group("susp_age_group").alias("suspect_age_group"),
        complaint_age_group("vic_age_group").alias("victim_age_group"),
        blank_to_null("boro_nm").alias("borough"),
        F.col("prem_typ_desc").alias("premis_desc"),
        double_or_null("latitude").alias("latitude"),
        double_or_null("longitude").alias("longitude"),
    )


def labelled(fact: DataFrame, race: DataFrame, age: DataFrame, coords: DataFrame) -> DataFrame:
    """The fact with member labels in place of ids; NULL where no member has the id.

    Negative ids (the unmatched-location marker) cannot name a member, so they
    are looked up as NULL keys, which keeps them off any single hot task.
    """

    def member_id(c):
        return F.when(F.col(c) >= 0, F.col(c))

    rows = lookup(fact, race, [(member_id("suspect_race_id"), "id")], {"race": "suspect_race"})
    rows = lookup(rows, race, [(member_id("vic_race_id"), "id")], {"race": "vic_race"})
    rows = lookup(rows, age, [(member_id("suspect_age_id"), "id")], {"age_group": "suspect_age_group"})
    rows = lookup(
        rows, age, [(member_id("vic_age_id"), "id")], {"age_group": "vic_age_group", "age": "vic_age"}
    )
    rows = lookup(
        rows,
        coords,
        [(member_id("location_id"), "id")],
        {"latitude": "latitude", "longitude": "longitude", "lat_lon": "lat_lon"},
    )
    return rows.select(
        "crime_location",
        "rpt_date_of_crime",
        "crime_code",
        "crime_desc",
        "suspect_race",
        "suspect_age_group",
        "vic_race",
        "vic_age_group",
        "vic_age",
        "area_or_boro",
        "premis_desc",
        "latitude",
        "longitude",
        "lat_lon",
    )
