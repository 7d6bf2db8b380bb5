"""Period reports over the incident fact.

Year filters are turned into date bounds on the bare date column so that
they push down to the Parquet scan; grouping uses Spark's partial (map-side)
aggregation, so a hot group never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import blank_to, relabel, year_bounds, year_text
from starmart.operators.lookups import lookup
from starmart.operators.reports import count_by, side_by_side
from starmart.plans.dimensions import NOT_AVAILABLE, UNKNOWN


def _in_years(fact: DataFrame, first: int, last: int) -> DataFrame:
    lo, hi = year_bounds(first, last)
    return fact.where(F.col("rpt_date_of_crime").between(lo, hi))


def race_year(fact: DataFrame, race: DataFrame, source: str = "NYC", year: int = 2012) -> DataFrame:
    """Fact rows of one source and year per suspect race id and label."""
    rows = _in_years(fact.where(F.col("crime_location") == source), year, year)
    rows = lookup(
        rows.select("suspect_race_id", "rpt_date_of_crime"),
        race,
        [(F.col("suspect_race_id"), "id")],
        {"race": "suspect_race"},
    )
    return count_by(
        rows,
        ["suspect_race_id", "suspect_race", year_text("rpt_date_of_crime").alias("year")],
    ).select("total", "suspect_race_id", "suspect_race", "year")


def race_year_relabelled(
    fact: DataFrame, race: DataFrame, source: str = "NYC", year: int = 2012
) -> DataFrame:
    """``race_year`` without ids, the not-available group shown as UNKNOWN."""
    report = race_year(fact, race, source, year)
    return report.select(
        "total",
        relabel("suspect_race", "suspect_race", {NOT_AVAILABLE: UNKNOWN}).alias("suspect_race"),
        "year",
    )


def area_year(fact: DataFrame, first: int = 2014, last: int = 2016) -> DataFrame:
    """Fact rows per source, area and year, relabelled after grouping."""
    rows = _in_years(fact, first, last)
    report = count_by(
        rows,
        ["crime_location", "area_or_boro", year_text("rpt_date_of_crime").alias("year")],
    )
    return report.select(
        "total",
        "crime_location",
        blank_to("area_or_boro", NOT_AVAILABLE, also_null=True).alias("area_or_boro"),
        "year",
    ).orderBy(F.col("year").asc_nulls_last(), F.col("total").asc_nulls_last())


def area_year_first(fact: DataFrame, k: int = 10, first: int = 2014, last: int = 2016) -> DataFrame:
    """The first ``k`` rows of the area report: smallest counts, earliest year."""
    return (
        area_year(fact, first, last)
        .orderBy(
            F.col("year").asc_nulls_last(),
            F.col("total").asc_nulls_last(),
            F.col("crime_location").asc_nulls_last(),
            F.col("area_or_boro").asc_nulls_last(),
        )
        .limit(k)
    )


def type_year(fact: DataFrame, source: str = "LAX", first: int = 2017, last: int = 2018) -> DataFrame:
    """Fact rows of one source per crime description and year."""
    rows = _in_years(fact.where(F.col("crime_location") == source), first, last)
    return (
        count_by(rows, ["crime_desc", year_text("rpt_date_of_crime").alias("year")])
        .select("total", "crime_desc", "year")
        .orderBy(F.col("year").asc_nulls_last(), F.col("total").asc_nulls_last())
    )


def premises_year(fact: DataFrame) -> DataFrame:
    """Fact rows per source, premises type and year."""
    return count_by(
        fact,
        ["crime_location", "premis_desc", year_text("rpt_date_of_crime").alias("year")],
    ).select("crime_location", "premis_desc", "year", "total")


def trend_by_month(fact: DataFrame) -> DataFrame:
    """Fact rows per source and calendar month (first day of the month)."""
    month = F.trunc("rpt_date_of_crime", "month").alias("month")
    return count_by(fact, ["crime_location", month]).select("crime_location", "month", "total")


def cities_side_by_side(fact: DataFrame) -> DataFrame:
    """Fact rows per year with one column per city, 0 where a city has none."""
    rows = fact.where(F.col("rpt_date_of_crime").isNotNull()).select(
        year_text("rpt_date_of_crime").alias("year"), "crime_location"
    )
    return side_by_side(rows, "year", "crime_location", {"LAX": "lax", "NYC": "nyc"})


def source_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per source city."""
    return count_by(fact, ["crime_location"]).select("total", "crime_location")


def area_year_change(fact: DataFrame) -> DataFrame:
    """Fact rows per source, area and year with the change from the area's previous year.

    The window runs per (source, area), whose rows are that area's years, so
    no partition grows with the data.  The first year of an area, and a year
    after a gap, compare with NULL.
    """
    from pyspark.sql import Window

    yearly = count_by(
        fact.where(F.col("rpt_date_of_crime").isNotNull()),
        ["crime_location", "area_or_boro", F.year("rpt_date_of_crime").alias("year")],
    )
    w = Window.partitionBy("crime_location", "area_or_boro").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("total").over(w)
    return yearly.select(
        "crime_location",
        "area_or_boro",
        F.col("year").cast("int").alias("year"),
        F.col("total").cast("long").alias("total"),
        F.when(prev_year == F.col("year") - 1, F.col("total") - prev_total).cast("long").alias("change"),
    )


#: dimension behind each id of the fact
REFERENCES = {
    "suspect_race_id": "d_race_type",
    "vic_race_id": "d_race_type",
    "suspect_age_id": "d_age_group",
    "vic_age_id": "d_age_group",
    "location_id": "d_coordinates",
}


def reference_check(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per city and dimension id of the fact: rows whose id is NULL or names no member.

    The fact is counted per id before the members are looked up.
    """
    refs = [
        F.struct(F.lit(c).alias("column_nm"), F.lit(t).alias("table_nm"), F.col(c).alias("member_id"))
        for c, t in REFERENCES.items()
    ]
    used = (
        fact.select("crime_location", F.inline(F.array(*refs)))
        .groupBy("crime_location", "column_nm", "table_nm", "member_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    members = reduce(
        DataFrame.unionByName,
        [dims[t].select(F.lit(t).alias("of"), "id", F.lit(True).alias("found")) for t in sorted(set(REFERENCES.values()))],
    )
    checked = lookup(used, members, [(F.col("table_nm"), "of"), (F.col("member_id"), "id")], {"found": "found"})

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    missing = F.col("member_id").isNull()
    return checked.groupBy("crime_location", "column_nm", "table_nm").agg(
        F.sum("rows").alias("total"),
        rows_where(missing).alias("null_ids"),
        rows_where(~missing & F.col("found").isNull()).alias("unknown_ids"),
    )
