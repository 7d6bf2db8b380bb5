"""End-to-end runs: the report run and the exploration run.

Both load the star from delivered lines into catalog tables and then read
only the stored tables, as a scheduled job or an analyst would.  Reports are
written as tables next to the star so that dashboards read them without
recomputing, and each run returns a small summary of what it produced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import repeated_groups, value_domain
from starmart.plans import reports
from starmart.plans.dimensions import NOT_AVAILABLE
from starmart.plans.feeds import FEEDS, STAGING_OF_FEED
from starmart.plans.load import load_star
from starmart.plans.schemas import DIMENSION_TABLES, FACT_TABLE, STAR_TABLES
from starmart.sources.tables import create_table, read_table, row_counts, write_table


def _write_report(spark: SparkSession, database: str, name: str, df: DataFrame) -> str:
    cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    create_table(spark, database, name, cols)
    write_table(df, database, name, overwrite=True)
    return name


def _summary(spark: SparkSession, database: str, steps: list[tuple[str, str]]) -> DataFrame:
    parts = [
        read_table(spark, database, table)
        .agg(F.count(F.lit(1)).cast("long").alias("total"))
        .select(F.lit(step).alias("step"), F.lit(table).alias("table_nm"), "total")
        for step, table in steps
    ]
    return reduce(DataFrame.unionByName, parts)


def load_and_report(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Full reload, then the load check and the three period reports.

    Returns ``(step, table_nm, total)``: the rows of every star table and of
    each written report.
    """
    load_star(spark, lines, database, mode="drop")
    fact = read_table(spark, database, FACT_TABLE)
    race = read_table(spark, database, "d_race_type")
    written = [
        _write_report(spark, database, "report_table_counts", row_counts(spark, database, STAR_TABLES)),
        _write_report(spark, database, "report_race_year", reports.race_year_relabelled(fact, race)),
        _write_report(spark, database, "report_area_year", reports.area_year(fact)),
        _write_report(spark, database, "report_type_year", reports.type_year(fact)),
    ]
    steps = [("load", t) for t in STAR_TABLES] + [("report", t) for t in written]
    return _summary(spark, database, steps)


def stored_reports(spark: SparkSession, database: str) -> DataFrame:
    """The load check and the three period reports of a stored star, in one table.

    Returns ``(report, crime_location, label, year, total)``; only the stored dimensions
    and the stored fact are read.
    """
    fact = read_table(spark, database, FACT_TABLE)
    race = read_table(spark, database, "d_race_type")
    none = F.lit(None).cast("string")
    parts = [
        ("check_table_counts", row_counts(spark, database, STAR_TABLES), none, "table_nm", none),
        ("report_race_year_relabelled", reports.race_year_relabelled(fact, race), F.lit("NYC"), "suspect_race", "year"),
        ("report_area_year", reports.area_year(fact), F.col("crime_location"), "area_or_boro", "year"),
        ("report_type_year", reports.type_year(fact), F.lit("LAX"), "crime_desc", "year"),
    ]
    selected = [
        df.select(
            F.lit(name).alias("report"),
            city.alias("crime_location"),
            F.col(label).alias("label"),
            (F.col(year) if isinstance(year, str) else year).alias("year"),
            "total",
        )
        for name, df, city, label, year in parts
    ]
    return reduce(DataFrame.unionByName, selected)


def stored_reference_check(spark: SparkSession, database: str) -> DataFrame:
    """Facts of a stored star whose dimension ids are NULL or name no member."""
    dims = {name: read_table(spark, database, name) for name in DIMENSION_TABLES}
    return reports.reference_check(read_table(spark, database, FACT_TABLE), dims)


def sample_feed(spark: SparkSession, lines: DataFrame, feed: str = "la", n: int = 1000) -> DataFrame:
    """The first ``n`` data lines of a feed read with header names and guessed types.

    Only the names of files are read to find those that hold the first lines.  The filter on
    these few names then reaches the scan, which skips the blocks of all other files.  At
    most ``n`` lines reach the driver, where Spark's CSV reader infers the types.
    """
    fmt = next(f for f in FEEDS if f.feed == feed)
    rows = lines.where(F.col("file_name").startswith(fmt.prefix))
    sizes = rows.groupBy("file_name").agg(F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"))
    header = sizes.agg(F.min("file_name")).first()[0]
    names, found = [header], 0
    for file in sizes.where("data_lines > 0").orderBy("file_name").limit(n).collect():
        if found >= n:
            break
        names.append(file.file_name)
        found += file.data_lines
    read = lines.where(F.col("file_name").isin(names))
    first = read.where((F.col("line_no") == 1) & (F.col("file_name") == header)).limit(1).collect()
    data = read.where(F.col("line_no") > 1).orderBy("file_name", "line_no").limit(n).select("line").collect()
    if not first:
        return spark.createDataFrame([], "line string")
    text = [first[0]["line"], *[r["line"] for r in data]]
    reader = spark.read.option("header", True).option("inferSchema", True).option("sep", fmt.separator)
    if fmt.quoted:
        reader = reader.option("quote", '"').option("escape", '"')
    else:
        reader = reader.option("quote", "\u0000")
    return reader.csv(spark.sparkContext.parallelize(text, 1))


def explore_load_check(
    spark: SparkSession, lines: DataFrame, database: str, mode: str = "drop", sample_rows: int = 1000
) -> DataFrame:
    """The exploration run: sample, reload phase by phase, check and draft reports.

    Returns ``(step, table_nm, total)`` for each table the run wrote.
    """
    if mode not in ("drop", "truncate"):
        raise ValueError("mode must be drop or truncate")
    samples = {fmt.feed: sample_feed(spark, lines, fmt.feed, sample_rows) for fmt in FEEDS[:2]}
    load_star(spark, lines, database, mode)
    fact = read_table(spark, database, FACT_TABLE)
    race = read_table(spark, database, "d_race_type")
    coords = read_table(spark, database, "d_coordinates")
    nyc = read_table(spark, database, STAGING_OF_FEED["nyc"])
    written = [
        _write_report(spark, database, "sample_la", samples["la"]),
        _write_report(spark, database, "sample_nyc", samples["nyc"]),
        _write_report(spark, database, "check_source_counts", reports.source_counts(fact)),
        _write_report(
            spark, database, "check_duplicate_coordinates", repeated_groups(coords, ["latitude", "longitude"])
        ),
        _write_report(spark, database, "check_table_counts", row_counts(spark, database, STAR_TABLES)),
        _write_report(spark, database, "check_race_domain", value_domain(nyc, "susp_race", NOT_AVAILABLE)),
        _write_report(spark, database, "draft_race_year", reports.race_year(fact, race)),
        _write_report(spark, database, "draft_area_year_first10", reports.area_year_first(fact, 10)),
    ]
    steps = [("load", t) for t in STAR_TABLES] + [("check", t) for t in written]
    return _summary(spark, database, steps)
