"""Publish a finished star to readers in one step.

A new star is loaded into a database of its own, so the one in use stays untouched.  The
published database holds one view per star table.  Each view shows the version that a
further view, ``published_version``, names, so replacing that one view switches all tables
together.  A load that fails publishes nothing.  Versions are kept; drop the databases of
old ones when no reader uses them any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.load import load_star, table_specs
from starmart.plans.schemas import STAR_TABLES
from starmart.sources.tables import create_database, create_table, qualified, row_counts, table_location

VERSION_VIEW = "published_version"


def publish_version(spark: SparkSession, built: str, database: str) -> None:
    """Switch all readers of ``database`` to the star tables of the database ``built``.

    No data is copied: each table is added where it lies, as a partition named after ``built``.
    """
    for name, columns in table_specs().items():
        if name in STAR_TABLES:
            create_table(spark, database, f"{name}_versions", columns, partition="version")
            place = f"PARTITION (version = '{built}') LOCATION '{table_location(spark, built, name)}'"
            spark.sql(f"ALTER TABLE {qualified(database, f'{name}_versions')} ADD IF NOT EXISTS {place}")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, VERSION_VIEW)} AS SELECT '{built}' AS version")
    for name in STAR_TABLES:
        names = ", ".join(f"`{column}`" for column, _ in table_specs()[name])
        source = f"SELECT {names} FROM {qualified(database, f'{name}_versions')}"
        shown = f"version = (SELECT version FROM {qualified(database, VERSION_VIEW)})"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified(database, name)} AS {source} WHERE {shown}")


def publish_star(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Load ``lines`` into a new star and publish it in ``database``; rows per star table."""
    built = f"{database}_{uuid.uuid4().hex[:12]}"
    beside = spark.catalog.getDatabase(database).locationUri.rstrip("/").removesuffix(".db")
    create_database(spark, built, f"{beside}_{built[-12:]}.db")
    load_star(spark, lines, built)
    publish_version(spark, built, database)
    return row_counts(spark, database, STAR_TABLES)
