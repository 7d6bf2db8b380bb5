"""Session-level settings the library reads rather than sets.

Lineage is cut with reliable checkpoints in the shared folder the cluster
names in ``spark.checkpoint.dir``; the library never falls back to a local
temporary folder, because executors on other machines could not read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor "
        "can read, such as a distributed file system path"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


_KNOWN_ROWS: dict[int, int] = {}


def remember_rows(df: DataFrame, rows: int) -> None:
    """Record the exact row count of a materialised DataFrame."""
    _KNOWN_ROWS[df.semanticHash()] = rows


def small_enough(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    A count recorded when the DataFrame was materialised is used when there
    is one; otherwise a distributed job counts the rows.
    """
    known = _KNOWN_ROWS.get(df.semanticHash())
    if known is not None:
        return known <= max_rows
    return df.count() <= max_rows


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the parallelism).

    A single large file with one row group is read by one task, which would
    leave parsing and per-row expressions single-threaded.  Inputs that are
    already split that finely are returned unchanged, so large multi-file
    tables pay nothing.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


# settings the jobs are designed for on a large cluster: adaptive execution
# with skewed-partition splitting, RocksDB state for the streaming
# de-duplication, and removal of checkpoint files no longer referenced
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(builder):
    """Add ``CLUSTER_SETTINGS`` to a ``SparkSession.builder``; settings given later win."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
