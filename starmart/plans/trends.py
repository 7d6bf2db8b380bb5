"""Long-run comparisons of the two cities: trends, crime types side by side, near repeats."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import year_text
from starmart.functions.geo import EARTH_RADIUS_KM, haversine_km
from starmart.plans.incidents import ATTRIBUTES

#: words that tell the type of a crime, whichever city describes it; the first match counts
CRIME_TYPES = {
    "homicide": "HOMICIDE|MURDER|MANSLAUGHTER",
    "sexual offense": "SEXUAL|RAPE",
    "robbery": "ROBBERY",
    "burglary": "BURGLARY",
    "vehicle theft": "VEHICLE STOLEN|VEHICLE THEFT|THEFT,? ?GRAND OF CAR",
    "theft": "THEFT|LARCENY|STOLEN|SHOPLIFT",
    "threats and harassment": "THREAT|MENACING|HARASS",
    "assault": "ASSAULT|BATTERY",
    "property damage": "DAMAGE|VANDAL|ARSON|MISCHIEF",
    "fraud and forgery": "FRAUD|FORGE|IDENTITY|COUNTERFEIT",
    "drugs": "DRUG|NARCOTIC",
    "weapons": "WEAPON|FIREARM",
}
OTHER_TYPE = "other"


def decade_trends(
    fact: DataFrame, first_year: int = 2010, last_year: int = 2019, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """How the yearly fact rows of each city and attribute value changed over a period.

    ``yearly_change`` is the slope of the least-squares line through the yearly counts,
    years without rows included, and ``relative_change`` its share of the mean year.  Each
    row adds its year's distance from the middle of the period, so one count gives both.
    """
    years = last_year - first_year + 1
    # twice the distance from the middle is a whole number
    distance = 2 * F.year("rpt_date_of_crime") - (first_year + last_year)
    spread = sum((2 * year - (first_year + last_year)) ** 2 for year in range(first_year, last_year + 1))
    values = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]
    slope = (2 * F.col("moment") / spread) if years > 1 else F.lit(0.0)
    return (
        fact.where(F.col("rpt_date_of_crime").between(f"{first_year}-01-01", f"{last_year}-12-31"))
        .select("crime_location", distance.alias("distance"), F.inline(F.array(*values)))
        .groupBy("crime_location", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("total"), F.sum("distance").alias("moment"))
        .select("crime_location", "attribute", "value", "total", slope.alias("yearly_change"))
        .withColumn("relative_change", F.col("yearly_change") * years / F.col("total"))
    )


def crime_type(description: Column) -> Column:
    """The type in ``CRIME_TYPES`` of a crime's description; null if there is none."""
    text, found = F.upper(description), F.when(description.isNull(), F.lit(None).cast("string"))
    for name, words in CRIME_TYPES.items():
        found = found.when(text.rlike(words), F.lit(name))
    return found.otherwise(F.lit(OTHER_TYPE))


def compare_crime_types(fact: DataFrame) -> DataFrame:
    """Per year and type of crime, each city's rows and their share of the city's year.

    Returns ``year, crime_type, lax_total, nyc_total, lax_share, nyc_share``; a type that a city
    does not have in a year counts 0.
    """
    counted = (
        fact.select("crime_location", year_text("rpt_date_of_crime").alias("year"), crime_type(F.col("crime_desc")).alias("crime_type"))
        .groupBy("year", "crime_type")
        .agg(*[F.count(F.when(F.col("crime_location") == city, 1)).alias(f"{city.lower()}_total") for city in ("LAX", "NYC")])
    )
    # the window holds one row per year and type, not fact rows
    year = Window.partitionBy("year")
    shares = [(F.col(f"{c}_total") / F.nullif(F.sum(f"{c}_total").over(year), F.lit(0))).alias(f"{c}_share") for c in ("lax", "nyc")]
    return counted.select("year", "crime_type", "lax_total", "nyc_total", *shares)


#: how many times the distance or period a cell of the grid is long; most rows then lie in one cell only
CELL_REACHES = 5


def _longitude_reach(band: Column, height: float, step: float) -> Column:
    """Degrees of longitude that cover the distance ``step`` in a band of latitude and beside it."""
    most = (F.abs(band) + 1) * height + step
    return F.when(most < 89.9, F.lit(step) / F.cos(F.radians(most))).otherwise(360.0)


def near_repeats(rows: DataFrame, km: float = 0.2, days: int = 14) -> DataFrame:
    """Per city and crime description, the incidents, and those with another one near by.

    ``rows`` has ``crime_location, crime_desc, incident_no, day, latitude, longitude``.  Two
    rows are near if they have other incident numbers, days at most ``days`` apart and points
    at most ``km`` apart.  Every row is put in the cells and periods of a grid that it touches
    within half of that reach, so two near rows share one.  The rows are shuffled by these once
    and compared there, where one hit is enough.
    """
    kind = ["crime_location", "crime_desc"]
    step = math.degrees(km / EARTH_RADIUS_KM) * 1.001
    height, length = CELL_REACHES * step, CELL_REACHES * days + 1
    east, reach = F.col("longitude") + 180, _longitude_reach(F.col("band"), height, step)
    # a whole number of cells, so that they close at the 180th meridian
    cells = F.greatest(F.floor(360.0 / (CELL_REACHES * reach)), F.lit(1))
    number = F.datediff("day", F.lit("1970-01-01"))

    def touched(place: Column, within: Column | float, size: Column | float) -> Column:
        """Numbers of the cells of length ``size`` that are at most half of ``within`` from ``place``."""
        return F.sequence(F.floor((place - within / 2) / size), F.floor((place + within / 2) / size))

    cell = [*kind, "band", "cell", "period"]
    placed = (
        rows.dropna(subset=[*kind, "incident_no", "day", "latitude", "longitude"])
        .withColumn("band", F.explode(touched(F.col("latitude"), step, height)))
        .withColumn("cell", F.explode(F.array_distinct(F.transform(touched(east, reach, 360.0 / cells), lambda c: F.pmod(c, cells)))))
        .withColumn("period", F.explode(touched(number, days, length)))
        .repartition(*cell)
    )
    # of many incidents on one day and point, two suffice to find another one
    spot = Window.partitionBy(*cell, "day", "latitude", "longitude").orderBy("incident_no")
    between = F.lag("incident_no").over(spot).isNotNull() & F.lead("incident_no").over(spot).isNotNull()
    others = placed.withColumn("between", between).where(~F.col("between"))

    def own(name: str) -> Column:
        return F.col(f"a.{name}").outer()

    close = F.abs(F.datediff(own("day"), "b.day")) <= days
    distance = haversine_km(own("latitude"), own("longitude"), F.col("b.latitude"), F.col("b.longitude"))
    same = reduce(and_, [F.col(f"b.{c}") == own(c) for c in cell])
    near = others.alias("b").where(same & (F.col("b.incident_no") != own("incident_no")) & close & (distance <= km + 1e-9))
    return (
        placed.alias("a").select(*kind, "incident_no", near.exists().cast("int").alias("near"))
        .groupBy(*kind, "incident_no")
        .agg(F.max("near").alias("near"))
        .groupBy(*kind)
        .agg(F.count(F.lit(1)).alias("incidents"), F.sum("near").alias("near_repeats"))
    )
