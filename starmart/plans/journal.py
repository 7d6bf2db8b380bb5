"""The record of loads that lets a later one finish what an earlier one left undone.

``load_journal`` holds the files each load set out to load, written before anything else
is touched.  The phase that a load is in is a property of that table, changed by one
catalog operation before the phase starts.  No reset drops or empties the journal.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import create_table, exists, qualified, read_table, write_partition

JOURNAL_TABLE = "load_journal"
JOURNAL_COLUMNS = [("mode", "string"), ("started_at", "timestamp"), ("file_name", "string")]
PHASES = ("reset", "staging", "dimensions", "facts")
FINISHED = "finished"
_PROPERTY = "starmart.load"


@dataclass(frozen=True)
class Load:
    """One load: how it treats existing tables, the phase it is in, and each dimension's first new id."""

    load_id: str
    mode: str
    phase: str
    first_ids: dict[str, int] = field(default_factory=dict)


def current_load(spark: SparkSession, database: str) -> Load | None:
    """The latest load that was started, finished or not."""
    if not exists(spark, database, JOURNAL_TABLE):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, JOURNAL_TABLE)}").collect()
    state = dict(map(tuple, rows)).get(_PROPERTY)
    return Load(**json.loads(state)) if state else None


def stopped_load(spark: SparkSession, database: str) -> Load | None:
    """The latest load if it never finished."""
    load = current_load(spark, database)
    return load if load and load.phase != FINISHED else None


def enter(spark: SparkSession, database: str, load: Load, phase: str, **changes) -> Load:
    """Record that the load enters ``phase``."""
    load = replace(load, phase=phase, **changes)
    state = json.dumps(asdict(load))
    spark.sql(f"ALTER TABLE {qualified(database, JOURNAL_TABLE)} SET TBLPROPERTIES ('{_PROPERTY}' = '{state}')")
    return load


def start(spark: SparkSession, database: str, files: DataFrame, mode: str, phase: str, load_id: str | None = None) -> Load:
    """Record the files of a new load, then that it enters its first phase."""
    create_table(spark, database, JOURNAL_TABLE, JOURNAL_COLUMNS, partition="load_id")
    load = Load(load_id or uuid.uuid4().hex, mode, phase)
    rows = files.select(F.lit(mode), F.current_timestamp(), "file_name")
    write_partition(rows, database, JOURNAL_TABLE, "load_id", load.load_id)
    return enter(spark, database, load, phase)


def planned_files(spark: SparkSession, database: str, load: Load) -> DataFrame:
    """Names of the files that the load set out to load."""
    return read_table(spark, database, JOURNAL_TABLE).where(F.col("load_id") == load.load_id).select("file_name")
