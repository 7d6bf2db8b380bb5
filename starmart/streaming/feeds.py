"""Structured Streaming jobs over delivered feed files as they land.

Landed deliveries are Parquet files of feed lines ``(file_name, line_no,
line, received_at)``; a delivered file's lines always land together in one
Parquet file.  Every job reads them with ``readStream`` and writes its
results with ``foreachBatch`` into ``batch_id=N`` partitions using dynamic
partition overwrite.  Spark may replay a micro-batch after a failure; the
replay then replaces its own earlier output, so a restart neither loses nor
repeats a line.  Progress and operator state live in the checkpoint folder.

Jobs:

* ``skip_redelivered_stream``: recognise files delivered again under a new
  name (same lines, same order) and stage first deliveries only;
* ``daily_counts_stream``: distinct incidents per city and day, with late
  files updating old days and nothing dropped for lateness;
* ``windowed_counts_stream``: incidents per event-time window, dropping
  lines later than the watermark allows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import mdy_date, mdy_or_fallback
from starmart.operators.lookups import lines_of_files
from starmart.plans.feeds import FEEDS, LA_FEED, NYC_FEED
from starmart.plans.load import parse_feeds
from starmart.sources.delimited import classify, feed_of

FEED_LINE_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"


def feed_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed feed lines as a stream, oldest landed files first."""
    return (
        spark.readStream.schema(FEED_LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing a replay."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier micro-batches (all of them when ``before`` is None)."""
    try:
        df = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # the first batch finds no output yet
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return df if before is None else df.where(F.col("batch_id") < before)


def run_batches(df: DataFrame, handler: Callable, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handler`` until its input is drained."""
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


# ---- staging as files land --------------------------------------------------

FILES_SCHEMA = "file_name string, feed string, received_at timestamp_ntz"
REJECT_SCHEMA = "file_name string, line_no bigint, feed string, reason string, line string"


def _staged_schema(fmt) -> str:
    cols = ", ".join(f"{n} {t}" for n, t in fmt.columns)
    return f"{cols}, file_name string, line_no bigint"


def _stage_batch(batch: DataFrame, output: str, batch_id: int, feeds=FEEDS) -> None:
    files = batch.select("file_name", feed_of("file_name").alias("feed"), "received_at").distinct()
    write_batch(files, f"{output}/files", batch_id)
    # parsed once; both the staged rows and the set-aside lines come from it
    parsed, rejects = parse_feeds(batch, feeds), None
    try:
        for fmt in feeds:
            rows = parsed[fmt.feed]
            good = rows.where(F.col("reason").isNull()).select(
                *[n for n, _ in fmt.columns], "file_name", "line_no"
            )
            write_batch(good, f"{output}/staged_{fmt.feed}", batch_id)
            bad = rows.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", F.lit(fmt.feed).alias("feed"), "reason", "line"
            )
            rejects = bad if rejects is None else rejects.unionByName(bad)
        write_batch(rejects, f"{output}/rejects", batch_id)
    finally:
        for rows in parsed.values():
            rows.unpersist()


# ---- re-delivered files -----------------------------------------------------

DELIVERY_SCHEMA = (
    "file_name string, feed string, received_at timestamp_ntz, lines bigint, "
    "h1 long, h2 long, h3 long, h4 long, duplicate_of string"
)


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: its data-line count and four 32-bit sums of line hashes.

    Each data line is hashed together with its line number, so the sums
    change with order as well as text.  The sums are plain aggregates, so a
    large file is summarised partially on many tasks instead of being
    gathered in one.  Two files with equal count and sums hold the same
    lines in the same order, barring a 128-bit hash collision.
    """
    a = F.xxhash64(F.col("line_no"), F.col("line"))
    b = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("order"))
    mask = F.lit(0xFFFFFFFF).cast("long")
    parts = {
        "h1": F.col("_a").bitwiseAND(mask),
        "h2": F.shiftrightunsigned(F.col("_a"), 32),
        "h3": F.col("_b").bitwiseAND(mask),
        "h4": F.shiftrightunsigned(F.col("_b"), 32),
    }
    # lines without a file name are no file's data
    data = (F.col("line_no") > 1) & F.col("file_name").isNotNull()
    hashed = lines.select("file_name", "received_at", F.when(data, a).alias("_a"), F.when(data, b).alias("_b"))
    sums = hashed.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count("_a").alias("lines"),
        *[F.coalesce(F.sum(e), F.lit(0)).cast("long").alias(k) for k, e in parts.items()],
    )
    return sums.select("file_name", feed_of("file_name").alias("feed"), "received_at", "lines", *parts)


def mark_redeliveries(new: DataFrame, earlier_firsts: DataFrame) -> DataFrame:
    """``duplicate_of`` for each new file: the earliest identical earlier file, else NULL.

    Earlier means a smaller ``received_at``, then a smaller ``file_name``,
    among first deliveries already recorded and the new files themselves.
    """
    sig = ["feed", "lines", "h1", "h2", "h3", "h4"]
    arrival = F.struct("received_at", "file_name")
    pool = earlier_firsts.select("file_name", "received_at", *sig).unionByName(
        new.select("file_name", "received_at", *sig)
    )
    # one row for each content, however many files have it
    first = pool.dropna(subset=["received_at", "file_name"]).groupBy(*sig).agg(F.min(arrival).alias("_first"))
    duplicate_of = F.when(F.col("_first") < arrival, F.col("_first.file_name"))
    return new.join(first, sig, "left").select(*new.columns, duplicate_of.alias("duplicate_of"))


def first_delivered(lines: DataFrame, marked: DataFrame) -> DataFrame:
    """The lines of files that ``marked`` does not name a duplicate."""
    return lines_of_files(lines, marked.where(F.col("duplicate_of").isNull()))


def skip_redelivered_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Record every landed file with ``duplicate_of`` and stage first deliveries only."""
    deliveries = f"{output}/deliveries"
    cols = [c.split()[0] for c in DELIVERY_SCHEMA.split(", ")]

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fresh = file_fingerprints(batch)
            firsts = read_batches(spark, deliveries, DELIVERY_SCHEMA, before=batch_id).where(
                F.col("duplicate_of").isNull()
            )
            marked = mark_redeliveries(fresh, firsts).select(*cols).persist()
            write_batch(marked, deliveries, batch_id)
            _stage_batch(first_delivered(batch, marked), output, batch_id)
            marked.unpersist()
        finally:
            batch.unpersist()

    return run_batches(feed_line_stream(spark, landing, max_files_per_trigger), handler, checkpoint)


def redelivery_report(spark: SparkSession, output: str) -> DataFrame:
    """One row per landed file: ``file_name, duplicate_of``."""
    return read_batches(spark, f"{output}/deliveries", DELIVERY_SCHEMA).select("file_name", "duplicate_of")


# ---- counts that stay current -----------------------------------------------


def incident_days(lines: DataFrame) -> DataFrame:
    """Staged western and eastern lines as ``(crime_location, day, incident_no, received_at)``."""
    west = classify(lines, LA_FEED).where(F.col("reason").isNull()).select(
        F.lit("LAX").alias("crime_location"),
        mdy_date("date_occ").alias("day"),
        F.col("dr_no").alias("incident_no"),
        "received_at",
    )
    east = classify(lines, NYC_FEED).where(F.col("reason").isNull()).select(
        F.lit("NYC").alias("crime_location"),
        mdy_or_fallback("cmplnt_fr_dt", "rpt_dt").alias("day"),
        F.col("cmplnt_num").cast("string").alias("incident_no"),
        "received_at",
    )
    return west.unionByName(east).where(F.col("day").isNotNull())


COUNT_SCHEMA = "crime_location string, day date, incidents bigint"


def daily_counts_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Distinct incidents per city and day, updated as files land.

    Streaming de-duplication keeps every (city, day, incident) seen in the
    state store, so a re-delivered file adds nothing and a late file updates
    its old day; no watermark is set because nothing may be dropped.  Each
    micro-batch writes the new totals of the days it changed.
    """
    counts = (
        incident_days(feed_line_stream(spark, landing, max_files_per_trigger))
        .dropDuplicates(["crime_location", "day", "incident_no"])
        .groupBy("crime_location", "day")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{output}/daily_counts", batch_id)

    return run_batches(counts, handler, checkpoint, output_mode="update")


def current_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest total of every (city, day) written so far."""
    rows = read_batches(spark, f"{output}/daily_counts", COUNT_SCHEMA)
    latest = rows.groupBy("crime_location", "day").agg(
        F.max(F.struct("batch_id", "incidents")).alias("_l")
    )
    return latest.select("crime_location", "day", F.col("_l.incidents").cast("long").alias("incidents"))


WINDOW_SCHEMA = "crime_location string, window_start timestamp, window_end timestamp, incidents bigint"


def windowed_counts_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    window: str = "7 days",
    delay: str = "30 days",
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Incident lines per city and event-time window of the occurrence day.

    The watermark trails the latest occurrence seen by ``delay``; lines for
    windows already closed are dropped and each window is written once, when
    the watermark passes its end.  Days after the file's arrival are mistyped; they are
    left out, as one of them would close every window before it.
    """
    rows = incident_days(feed_line_stream(spark, landing, max_files_per_trigger))
    arrived = F.coalesce(F.col("day") <= F.to_date("received_at"), F.lit(True))
    events = rows.where(arrived).withColumn("event_time", F.to_timestamp(F.col("day")))
    counts = (
        events.withWatermark("event_time", delay)
        .groupBy("crime_location", F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .select(
            "crime_location",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "incidents",
        )
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{output}/windowed_counts", batch_id)

    return run_batches(counts, handler, checkpoint, output_mode="append")


def windowed_counts(spark: SparkSession, output: str) -> DataFrame:
    """Every window the stream has closed."""
    return read_batches(spark, f"{output}/windowed_counts", WINDOW_SCHEMA).drop("batch_id")
