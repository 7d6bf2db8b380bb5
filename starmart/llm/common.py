"""Small helpers the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir, checkpointed

#: a word is a run of anything but ASCII blanks and line breaks
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: most rows of a table that is sent whole to every executor
BROADCAST_ROWS = 200_000


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that long texts stay within a task's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` materialised, and marked for broadcast only if it has few rows.

    A larger one is joined by shuffling, where adaptive execution splits hot keys.
    """
    df = checkpointed(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def evaluated_once(column: Column) -> Column:
    """The column, marked so that later filters read its value.

    The optimizer would otherwise move a filter below the projection and repeat the whole
    expression in it, which for nested higher-order functions grows without end.
    """
    return F.when(F.spark_partition_id() >= 0, column)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder, not yet made, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the same run made with ``new_folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
