"""Readers for delivered files on any Hadoop-compatible path.

The feeds bind fields by position and skip one header line, so the readers
apply an explicit schema instead of the header names.  Schema inference is
only offered for exploration samples, because it costs an extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.lookups import lookup
from starmart.plans.schemas import ddl
from starmart.session import checkpointed


def csv_load(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[tuple[str, str]],
    mode: str = "FAILFAST",
) -> DataFrame:
    """Comma-separated text with double-quote quoting and doubled-quote escapes."""
    return (
        spark.read.schema(ddl(columns))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
        .csv(path)
    )


def delimited_load(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[tuple[str, str]],
    sep: str = ";",
    mode: str = "FAILFAST",
) -> DataFrame:
    """Separated text with a header and no quote handling."""
    return (
        spark.read.schema(ddl(columns))
        .option("header", True)
        .option("sep", sep)
        .option("quote", "")
        .option("mode", mode)
        .csv(path)
    )


def csv_sample(spark: SparkSession, path: str | Sequence[str], n: int = 1000) -> DataFrame:
    """The first ``n`` rows with header names and guessed column types."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .csv(path)
        .limit(n)
    )


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``: ``file_name, line_no, line, received_at``.

    ``folder`` is an absolute path or a URI, ``file_name`` the path below it and
    ``received_at`` the time at which the file was last changed.  Large files are read in
    blocks by several tasks; a line's number is its place in its block plus the lines of
    the file's earlier blocks, so only one row per block is gathered to number them.
    """
    meta = "_metadata.file_"
    # a plus sign stands for itself in a path, but for a blank in encoded text
    path = F.replace(F.parse_url(F.col(f"{meta}path"), F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    below = len(urlsplit(folder).path.rstrip("/")) + 2
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    # stored once, so that rows and their blocks' sizes come from the same reading
    rows = checkpointed(
        text.select(
            F.substr(F.url_decode(path), F.lit(below)).alias("file_name"),
            F.col(f"{meta}block_start").alias("block"),
            F.col("value").alias("line"),
            F.col(f"{meta}modification_time").cast("timestamp_ntz").alias("received_at"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("file_name", "block")
        .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
        .select("file_name", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    numbered = lookup(rows, blocks, [(F.col("file_name"), "file_name"), (F.col("block"), "block")], {"shift": "shift"})
    return numbered.select("file_name", (F.col("row") + F.col("shift") + 1).alias("line_no"), "line", "received_at")
