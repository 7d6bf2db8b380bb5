"""Dimension builders of the incident star.

Each builder takes staged feed rows and returns the distinct members.  The
``*_members`` functions return members without ids; ``with_ids`` numbers them
densely in a fixed order (ascending, NULLs last, text by code point) so that a
rebuild over the same rows gives the same ids however the input is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import band, blank_to, int_or_null
from starmart.operators.keys import surrogate_key

# age bands of the victim age dimension: inclusive bounds and label
AGE_BANDS = [
    (0, 17, "<18"),
    (18, 24, "18-24"),
    (25, 44, "25-44"),
    (45, 64, "45-64"),
    (65, 1000, "<65"),
]

# the fixed gender members in their insertion order: code and description
GENDER_MEMBERS = [("M", "Male"), ("F", "Female"), ("U", "UNKNOWN")]

UNKNOWN = "UNKNOWN"
NOT_AVAILABLE = "N/A"


def victim_age(text="vict_age"):
    """Victim age text read as an integer after trimming; NULL if not one."""
    return int_or_null(text)


def unknown_age_members(la: DataFrame) -> DataFrame:
    """'UNKNOWN' members: ages of rows whose text has a hyphen or reads as 0."""
    age = victim_age()
    return (
        la.where(F.col("vict_age").contains("-") | (age == 0))
        .select(F.lit(UNKNOWN).alias("age_group"), age.alias("age"))
        .distinct()
    )


def age_band_members(la: DataFrame) -> DataFrame:
    """One member per distinct hyphen-free age, labelled by ``AGE_BANDS``."""
    ages = (
        la.where(F.col("vict_age").isNotNull() & ~F.col("vict_age").contains("-"))
        .select(victim_age().alias("age"))
        .distinct()
    )
    return ages.select(band(F.col("age"), AGE_BANDS).alias("age_group"), "age")


def age_group_members(la: DataFrame) -> DataFrame:
    """Unknown ages, then banded ages, kept side by side (age 0 twice)."""
    return unknown_age_members(la).withColumn("_part", F.lit(0)).unionByName(
        age_band_members(la).withColumn("_part", F.lit(1))
    )


def area_members(nyc: DataFrame, la: DataFrame) -> DataFrame:
    """Distinct (source tag, area) pairs; NULL boroughs are left out."""
    east = nyc.where(F.col("boro_nm").isNotNull()).select(
        F.lit("NYC").alias("area_cd"), F.col("boro_nm").alias("area_name")
    )
    west = la.select(F.lit("LAX").alias("area_cd"), F.col("area_name"))
    return east.unionByName(west).distinct()


def coordinate_members(nyc: DataFrame) -> DataFrame:
    """Distinct text triples of latitude, longitude and point."""
    return nyc.select("latitude", "longitude", "lat_lon").distinct()


def la_coordinate_members(la: DataFrame) -> DataFrame:
    """Distinct (lat, lon) text pairs with the point written as '(lat,lon)'."""
    pairs = la.select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).distinct()
    return pairs.withColumn(
        "lat_lon", F.concat(F.lit("("), "latitude", F.lit(","), "longitude", F.lit(")"))
    )


def race_members(nyc: DataFrame, column: str = "susp_race") -> DataFrame:
    """Distinct non-NULL race labels, a blank label shown as 'N/A'."""
    return (
        nyc.where(F.col(column).isNotNull())
        .select(blank_to(column, NOT_AVAILABLE).alias("race"))
        .distinct()
    )


def jurisdiction_members(nyc: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs, NULL equal to NULL."""
    return nyc.select(
        F.col("jurisdiction_code").alias("juris_cd"), "juris_desc"
    ).distinct()


def gender_members(spark: SparkSession) -> DataFrame:
    """The three fixed gender members."""
    rows = [(i, g, d) for i, (g, d) in enumerate(GENDER_MEMBERS)]
    return spark.createDataFrame(rows, "_part int, gender string, gender_desc string")


def place_members(zips: DataFrame) -> DataFrame:
    """Distinct places of the ZIP list; the ZIP stays text."""
    return zips.select(
        "city",
        "state",
        "zip",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    ).distinct()


# id order of each dimension: the sort columns (ascending, NULLs last)
ID_ORDER = {
    "d_age_group": ["_part", "age", "age_group"],
    "d_area": ["area_cd", "area_name"],
    "d_coordinates": ["latitude", "longitude", "lat_lon"],
    "d_gender_type": ["_part"],
    "d_jurisdiction": ["juris_cd", "juris_desc"],
    "d_race_type": ["race"],
    "d_us_cities": ["city", "state", "zip", "lat", "lon"],
}


def with_ids(members: DataFrame, table: str, start: int = 0) -> DataFrame:
    """Number the members of ``table`` in its id order.

    The numbered members are materialised once in the checkpoint folder, so
    the several lookups that read a dimension do not rebuild it.
    """
    return surrogate_key(members, ID_ORDER[table], start=start, drop=["_part"])


def build_members(
    spark: SparkSession, la: DataFrame, nyc: DataFrame, zips: DataFrame
) -> dict[str, DataFrame]:
    """Members of all seven dimensions, without ids."""
    return {
        "d_age_group": age_group_members(la),
        "d_area": area_members(nyc, la),
        "d_coordinates": coordinate_members(nyc),
        "d_gender_type": gender_members(spark),
        "d_jurisdiction": jurisdiction_members(nyc),
        "d_race_type": race_members(nyc),
        "d_us_cities": place_members(zips),
    }


def build_dimensions(
    spark: SparkSession, la: DataFrame, nyc: DataFrame, zips: DataFrame
) -> dict[str, DataFrame]:
    """All seven dimensions with dense ids."""
    return {
        name: with_ids(members, name)
        for name, members in build_members(spark, la, nyc, zips).items()
    }
