"""The three delivered feeds and how their lines become staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.schemas import LA_COLUMNS, NYC_COLUMNS, ZIP_COLUMNS
from starmart.session import spread
from starmart.sources.delimited import FeedFormat

LA_FEED = FeedFormat("la", LA_COLUMNS, separator=",", quoted=True)
NYC_FEED = FeedFormat("nyc", NYC_COLUMNS, separator=",", quoted=True)
ZIP_FEED = FeedFormat("zip", ZIP_COLUMNS, separator=";", quoted=False)
FEEDS = [LA_FEED, NYC_FEED, ZIP_FEED]

STAGING_OF_FEED = {
    "la": "staging_la_crime",
    "nyc": "staging_nyc_crime",
    "zip": "staging_us_cities",
}
REJECTS_TABLE = "staging_rejects"
REJECTS_COLUMNS = [
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("feed", "string"),
    ("reason", "string"),
    ("line", "string"),
]


def read_source(spark: SparkSession, source_dir: str, name: str, parallel: bool = False) -> DataFrame:
    """Read one source table ``<source_dir>/<name>.parquet``.

    With ``parallel`` a table read as fewer partitions than the session's
    parallelism is spread over more tasks before any per-row work.  That pays
    for delivered text lines, whose parsing dominates; typed tables are read
    as they are split.
    """
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if parallel else df
