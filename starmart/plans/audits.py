"""Audits of the delivered feeds: dates, codes, points, lags and sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    date_status,
    decimal_or_null,
    double_or_null,
    mdy_date,
    mdy_or_fallback,
)
from starmart.operators.quality import profile_columns
from starmart.plans.dimensions import victim_age


def profile_feeds(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every feed column."""
    return reduce(DataFrame.unionByName, [profile_columns(df, name) for name, df in tables.items()])


def date_audit(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per date column: missing, unreadable and readable counts and the readable range.

    One scan per table computes every column's figures in a single aggregate.
    """
    parts = []
    for table, (df, columns) in tables.items():
        aggs = []
        for i, c in enumerate(columns):
            status = date_status(c)
            d = mdy_date(c)
            aggs += [
                F.count(F.when(status == "missing", 1)).alias(f"m{i}"),
                F.count(F.when(status == "unreadable", 1)).alias(f"u{i}"),
                F.count(F.when(status == "readable", 1)).alias(f"r{i}"),
                F.min(d).alias(f"lo{i}"),
                F.max(d).alias(f"hi{i}"),
            ]
        figures = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_nm"),
                    F.col(f"m{i}").cast("long").alias("missing"),
                    F.col(f"u{i}").cast("long").alias("unreadable"),
                    F.col(f"r{i}").cast("long").alias("readable"),
                    F.col(f"lo{i}").alias("min_date"),
                    F.col(f"hi{i}").alias("max_date"),
                )
                for i, c in enumerate(columns)
            ]
        )
        parts.append(
            figures.select(F.lit(table).alias("table_nm"), F.explode(rows).alias("r")).select(
                "table_nm", "r.*"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def code_conflicts(pairs: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Codes with two or more distinct descriptions.

    ``pairs`` holds ``(column name, table, code column, description column)``.
    Counting per (code, description) first keeps a hot code partial.
    """
    parts = []
    for name, df, code, desc in pairs:
        per_desc = (
            df.where(F.col(code).isNotNull())
            .groupBy(F.col(code).cast("string").alias("code"), F.col(desc).alias("d"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        per_code = per_desc.groupBy("code").agg(
            F.count("d").alias("descriptions"), F.sum("n").alias("total")
        )
        parts.append(
            per_code.where(F.col("descriptions") >= 2).select(
                F.lit(name).alias("column_nm"),
                "code",
                F.col("descriptions").cast("long").alias("descriptions"),
                F.col("total").cast("long").alias("total"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def spelling_variants(la: DataFrame, nyc: DataFrame) -> DataFrame:
    """Points written in more than one way, per source."""

    def variants(df, source, spelling_cols, lat, lon, skip_zero):
        la_, lo_ = decimal_or_null(lat), decimal_or_null(lon)
        keep = la_.isNotNull() & lo_.isNotNull()
        for c in spelling_cols:
            keep = keep & F.col(c).isNotNull()
        if skip_zero:
            keep = keep & ~((la_ == 0) & (lo_ == 0))
        per_spelling = (
            df.where(keep)
            .groupBy(la_.alias("_plat"), lo_.alias("_plon"), *spelling_cols)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return (
            per_spelling.groupBy("_plat", "_plon")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("total"))
            .where(F.col("spellings") >= 2)
            .select(
                F.lit(source).alias("crime_location"),
                F.col("_plat").alias("latitude"),
                F.col("_plon").alias("longitude"),
                F.col("spellings").cast("long").alias("spellings"),
                F.col("total").cast("long").alias("total"),
            )
        )

    return variants(la, "LAX", ["lat", "lon"], "lat", "lon", True).unionByName(
        variants(nyc, "NYC", ["latitude", "longitude", "lat_lon"], "latitude", "longitude", False)
    )


def _ungeocoded(lat, lon):
    la_, lo_ = double_or_null(lat), double_or_null(lon)
    return la_.isNull() | lo_.isNull() | ((la_ == 0) & (lo_ == 0))


def located_rows(la: DataFrame, nyc: DataFrame) -> DataFrame:
    """Both feeds as ``(crime_location, year, ungeocoded, place)`` rows.

    ``place`` is the exact point text: the (lat, lon) pair for the western
    feed and ``lat_lon`` for the eastern one; NULL when a part is missing.
    """
    west = la.select(
        F.lit("LAX").alias("crime_location"),
        F.year(mdy_date("date_occ")).alias("year"),
        _ungeocoded("lat", "lon").alias("ungeocoded"),
        F.when(
            F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon")
        ).alias("place"),
    )
    east = nyc.select(
        F.lit("NYC").alias("crime_location"),
        F.year(mdy_or_fallback("cmplnt_fr_dt", "rpt_dt")).alias("year"),
        _ungeocoded("latitude", "longitude").alias("ungeocoded"),
        F.when(
            F.col("lat_lon").isNotNull(),
            F.struct(F.col("lat_lon").alias("lat"), F.lit("").alias("lon")),
        ).alias("place"),
    )
    return west.unionByName(east)


def missing_location_share(la: DataFrame, nyc: DataFrame) -> DataFrame:
    """Rows and rows without usable coordinates per source and year."""
    return (
        located_rows(la, nyc)
        .groupBy("crime_location", "year")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(F.col("ungeocoded"), 1)).alias("ungeocoded"),
        )
        .select(
            "crime_location",
            "year",
            F.col("total").cast("long").alias("total"),
            F.col("ungeocoded").cast("long").alias("ungeocoded"),
        )
    )


def approx_distinct_points(la: DataFrame, nyc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct places per source and year."""
    return (
        located_rows(la, nyc)
        .groupBy("crime_location", "year")
        .agg(F.approx_count_distinct("place", rsd).cast("double").alias("points_estimate"))
    )


def exact_distinct_points(la: DataFrame, nyc: DataFrame) -> DataFrame:
    """The exact counterpart of ``approx_distinct_points``."""
    return (
        located_rows(la, nyc)
        .groupBy("crime_location", "year")
        .agg(F.count_distinct("place").cast("long").alias("points"))
    )


def victim_age_quartiles(la: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate victim age quartiles per area (ages 1 to 120).

    ``percentile_approx`` keeps a bounded sketch per group, so even an area
    with a third of all rows is summarised without sorting it; its rank
    error is at most ``1 / accuracy``.
    """
    age = victim_age()
    rows = la.where(age.between(1, 120)).select("area_name", age.alias("age"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("area_name")
        .agg(F.count(F.lit(1)).alias("ages"), q.alias("q"))
        .select(
            "area_name",
            F.col("ages").cast("long").alias("ages"),
            F.col("q")[0].cast("int").alias("q25"),
            F.col("q")[1].cast("int").alias("q50"),
            F.col("q")[2].cast("int").alias("q75"),
        )
    )


# report lag buckets in days: label, inclusive lower and upper bound
LAG_BUCKETS = [
    ("0", 0, 0),
    ("1-7", 1, 7),
    ("8-30", 8, 30),
    ("31-365", 31, 365),
]


def lag_distribution(la: DataFrame, nyc: DataFrame) -> DataFrame:
    """Rows per source and reporting-lag bucket (days from occurrence to report)."""

    def lags(df, source, reported, occurred):
        return df.select(
            F.lit(source).alias("crime_location"),
            F.datediff(mdy_date(reported), mdy_date(occurred)).alias("lag"),
        )

    rows = lags(la, "LAX", "date_rptd", "date_occ").unionByName(
        lags(nyc, "NYC", "rpt_dt", "cmplnt_fr_dt")
    ).where(F.col("lag").isNotNull())
    bucket = F.when(F.col("lag") < 0, F.lit("negative"))
    for label, lo, hi in LAG_BUCKETS:
        bucket = bucket.when(F.col("lag").between(lo, hi), F.lit(label))
    bucket = bucket.otherwise(F.lit("over 365"))
    return (
        rows.groupBy("crime_location", bucket.alias("lag_bucket"))
        .agg(F.count(F.lit(1)).cast("long").alias("total"))
    )


def zip_duplicates(zips: DataFrame) -> DataFrame:
    """ZIP codes on more than one row, with their number of distinct variants."""
    per_variant = zips.groupBy(*zips.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_variant.groupBy("zip")
        .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("total") > 1)
        .select(
            "zip",
            F.col("total").cast("long").alias("total"),
            F.col("variants").cast("long").alias("variants"),
        )
    )


def complaints_by_sex(nyc: DataFrame) -> DataFrame:
    """Distinct complaint numbers per suspect sex, victim sex and premises."""
    keys = ["susp_sex", "vic_sex", "prem_typ_desc"]
    per_number = nyc.groupBy(*keys, "cmplnt_num").agg(F.count(F.lit(1)).alias("_n"))
    return per_number.groupBy(*keys).agg(
        F.count("cmplnt_num").cast("long").alias("complaints")
    )



def incident_points(la: DataFrame, nyc: DataFrame) -> DataFrame:
    """Distinct point texts per source whose parts read as numbers, not both zero."""

    def points(df, source, lat, lon):
        return (
            df.select(F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))
            .distinct()
            .select(
                F.lit(source).alias("crime_location"),
                "latitude",
                "longitude",
                double_or_null("latitude").alias("lat"),
                double_or_null("longitude").alias("lon"),
            )
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
        )

    return points(la, "LAX", "lat", "lon").unionByName(points(nyc, "NYC", "latitude", "longitude"))


def nearest_zip(la: DataFrame, nyc: DataFrame, zips: DataFrame) -> DataFrame:
    """Each incident point with its nearest ZIP centroid and the distance in km."""
    from starmart.operators.nearest import nearest

    candidates = zips.select(
        "zip", "city", "state", double_or_null("latitude").alias("lat"), double_or_null("longitude").alias("lon")
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    found = nearest(
        incident_points(la, nyc), ["crime_location", "latitude", "longitude"], candidates, ["zip", "city", "state"]
    )
    return found.select("crime_location", "latitude", "longitude", "zip", "city", "state", "distance_km")


def hotspot_points(la: DataFrame, nyc: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent usable points per source, by rows reported there.

    Points are exact (latitude, longitude) texts that read as numbers and are
    not both zero; ties go to the smaller latitude, then longitude text.
    """
    from starmart.operators.reports import top_k_per_group

    def rows(df, source, lat, lon):
        usable = ~_ungeocoded(lat, lon)
        return df.where(usable).select(
            F.lit(source).alias("crime_location"), F.col(lat).alias("latitude"), F.col(lon).alias("longitude")
        )

    counts = (
        rows(la, "LAX", "lat", "lon")
        .unionByName(rows(nyc, "NYC", "latitude", "longitude"))
        .groupBy("crime_location", "latitude", "longitude")
        .agg(F.count(F.lit(1)).cast("long").alias("total"))
    )
    order = [F.col("total").desc(), F.col("latitude").asc(), F.col("longitude").asc()]
    top = top_k_per_group(counts, ["crime_location"], order, k, bucket_by=["latitude", "longitude"])
    return top.select("crime_location", F.col("rank").cast("int").alias("rank"), "latitude", "longitude", "total")
