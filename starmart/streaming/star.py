"""Loading the star itself while delivered files land.

Every micro-batch is a load of its own, named after the stream's checkpoint and the batch.
It goes through the same staging tables, journal and list of loaded files as any other
load.  Spark repeats a batch that was not committed; its partitions are then replaced and
its files are known, so nothing is lost or written twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.feeds import LA_FEED, NYC_FEED
from starmart.plans.incidents import append_incident_lines
from starmart.plans.load import append_delivery, create_star, record_files, stage_lines
from starmart.sources.delimited import classify
from starmart.streaming.feeds import feed_line_stream, run_batches


def _load_id(checkpoint: str, batch_id: int) -> str:
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{batch_id:09d}"


def stage_stream(
    spark: SparkSession, landing: str, database: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Stage every landed line in the staging tables or set it aside; runs until the landing is drained.

    The files count as loaded, so loads do not stage them again; ``load_dimensions`` and
    ``load_fact`` build the star from the staged rows.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        # the stream's own session writes and reads the tables
        session, load_id = batch.sparkSession, _load_id(checkpoint, batch_id)
        create_star(session, database)
        stage_lines(session, batch, database, load_id)
        record_files(session, batch, database, load_id)

    return run_batches(feed_line_stream(spark, landing, max_files_per_trigger), handler, checkpoint)


def load_star_stream(
    spark: SparkSession,
    landing: str,
    database: str,
    descent_codes: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Add every landed file to the star, and its lines to the fact with one row per staged line."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        session, load_id = batch.sparkSession, _load_id(checkpoint, batch_id)
        # every phase of the load reads the lines, and the landed files are read for the first one only
        batch = batch.persist()
        try:
            append_delivery(session, batch, database, load_id=load_id)
            west, east = (classify(batch, fmt).where("reason IS NULL") for fmt in (LA_FEED, NYC_FEED))
            append_incident_lines(session, west, east, descent_codes, database, load_id)
        finally:
            batch.unpersist()

    return run_batches(feed_line_stream(spark, landing, max_files_per_trigger), handler, checkpoint)
