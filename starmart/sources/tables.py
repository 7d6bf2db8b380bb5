"""Catalog tables: create, write, empty, drop and describe.

Tables are managed Parquet tables in a catalog database whose location the
caller chooses (for example a folder under the cluster's shared storage).
Emptying and dropping use Spark SQL's own ``TRUNCATE TABLE`` and ``DROP
TABLE``, so only Spark removes table data, and only for tables it manages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, optionally at a given location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"`{database}`.`{table}`")


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    columns: Sequence[tuple[str, str]],
    partition: str | None = None,
    keep_others: bool = False,
) -> bool:
    """Create an empty Parquet table unless it exists; True if it was created.

    ``partition`` names a further text column by which the table is partitioned.  With
    ``keep_others``, overwriting the table replaces only the partitions that get new rows.
    """
    if exists(spark, database, table):
        return False
    cols = ", ".join(f"`{name}` {typ}" for name, typ in [*columns, *([(partition, "string")] if partition else [])])
    options = " OPTIONS (partitionOverwriteMode 'dynamic')" if keep_others else ""
    by = f" PARTITIONED BY (`{partition}`)" if partition else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({cols}) USING parquet{options}{by}")
    return True


def create_tables(
    spark: SparkSession, database: str, specs: dict[str, Sequence[tuple[str, str]]]
) -> dict[str, bool]:
    """Create every missing table; existing ones keep their rows and schema."""
    return {name: create_table(spark, database, name, cols) for name, cols in specs.items()}


def truncate_tables(spark: SparkSession, database: str, names: Iterable[str]) -> list[str]:
    """Empty the tables that exist, keeping their schemas; return their names."""
    done = []
    for name in names:
        if exists(spark, database, name):
            spark.sql(f"TRUNCATE TABLE {qualified(database, name)}")
            done.append(name)
    return done


def drop_tables(spark: SparkSession, database: str, names: Iterable[str]) -> dict[str, bool]:
    """Drop the tables that exist; map each name to whether it existed."""
    existed = {}
    for name in names:
        existed[name] = exists(spark, database, name)
        if existed[name]:
            spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
    return existed


def write_table(df: DataFrame, database: str, table: str, overwrite: bool = True) -> None:
    """Insert ``df`` into an existing table, binding columns by position."""
    df.write.insertInto(f"{database}.{table}", overwrite=overwrite)


def write_partition(df: DataFrame, database: str, table: str, partition: str, value: str) -> None:
    """Replace one partition of a table by ``df``, binding the other columns by position.

    Writing the same partition again replaces it, so a repeated write adds nothing.
    """
    view = f"rows_{uuid.uuid4().hex}"
    df.createTempView(view)
    try:
        df.sparkSession.sql(f"INSERT OVERWRITE TABLE {qualified(database, table)} PARTITION (`{partition}` = '{value}') TABLE {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)


def _shown(spark: SparkSession, database: str, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, name)}").collect()
    return {row.key.removeprefix("starmart."): row.value for row in rows}


def shown_table(spark: SparkSession, database: str, name: str) -> str:
    """The table that the switched table ``name`` shows now."""
    return _shown(spark, database, name)["shows"]


def table_version(spark: SparkSession, database: str, name: str) -> str | None:
    """Another text after each switch of ``name``; None if it does not exist."""
    return _shown(spark, database, name)["version"] if exists(spark, database, name) else None


def note_of(spark: SparkSession, database: str, name: str) -> str | None:
    """The note that the latest switch of ``name`` left."""
    return _shown(spark, database, name).get("note")


def switch_table(df: DataFrame, database: str, name: str, note: str = "") -> DataFrame:
    """Replace the rows that readers of ``name`` see by ``df``, all at once; return them.

    ``name`` is a view over one of two tables.  The other one is written first, so ``df``
    may read ``name``, and a write that fails leaves readers what they had.
    """
    spark = df.sparkSession
    last = shown_table(spark, database, name) if exists(spark, database, name) else None
    target = f"{name}_b" if last == f"{name}_a" else f"{name}_a"
    create_table(spark, database, target, [(f.name, f.dataType.simpleString()) for f in df.schema.fields])
    write_table(df, database, target)
    _show(spark, database, name, f"SELECT * FROM {qualified(database, target)}", shows=target, note=note)
    return read_table(spark, database, name)


def _show(spark: SparkSession, database: str, name: str, query: str, **properties: str) -> None:
    """Let the view ``name`` show ``query`` from now on, as a new version with these properties."""
    properties["version"] = uuid.uuid4().hex
    listed = ", ".join(f"'starmart.{key}' = '{value}'" for key, value in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, name)} TBLPROPERTIES ({listed}) AS {query}")


def merge_parts(
    delta: DataFrame,
    database: str,
    name: str,
    keys: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    parts: int = 64,
) -> DataFrame:
    """Merge ``delta`` into the rows that readers of ``name`` see, all at once; return them.

    The rows are divided into ``parts`` by a hash of their ``keys``.  Only parts that ``delta``
    has rows for are read and written: ``merge(stored, delta)`` gets their stored rows and
    returns the new ones, which must hold at least one row for each of these parts.  The number
    of parts is set when the table is first written; choose it so that a part stays a small
    share of the work, such as some tens of gigabytes.

    Each part has two places in the table ``<name>_parts``, and ``name`` is a view of one of
    them for each part.  The hidden place is written first, so a merge that fails leaves
    readers what they had.  ``delta`` is read more than once and should be a stored table.
    """
    spark = delta.sparkSession
    table = f"{name}_parts"
    shown = _shown(spark, database, name) if exists(spark, database, name) else {"parts": parts, "second": "0"}
    parts, second = int(shown["parts"]), int(shown["second"], 16)

    def place(part: int, bits: int) -> str:
        return f"{part}{'b' if bits >> part & 1 else 'a'}"

    part_of = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    # at most one small row for each part
    touched = [row.part for row in delta.select(part_of.alias("part")).distinct().collect()]
    layout = [(f.name, f.dataType.simpleString()) for f in delta.schema.fields]
    create_table(spark, database, table, layout, partition="place", keep_others=True)
    if touched:
        stored = read_table(spark, database, table).where(F.col("place").isin([place(p, second) for p in touched]))
        for part in touched:
            second ^= 1 << part
        places = F.array(*[F.lit(place(p, second)) for p in range(parts)])
        merged = merge(stored.drop("place"), delta).select(*delta.columns)
        # files of an even size, also where one part outweighs the others
        rows = merged.withColumn("place", F.get(places, part_of)).hint("rebalance", "place")
        write_table(rows, database, table)
    if touched or not exists(spark, database, name):
        columns = ", ".join(f"`{column}`" for column in delta.columns)
        listed = ", ".join(f"'{place(p, second)}'" for p in range(parts))
        query = f"SELECT {columns} FROM {qualified(database, table)} WHERE place IN ({listed})"
        _show(spark, database, name, query, parts=str(parts), second=f"{second:x}")
    return read_table(spark, database, name)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(qualified(database, table))


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """The folder that holds the table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def describe_tables(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """One row per column, partition columns left out: ``table_nm, position, column_nm, data_type``."""
    rows = []
    for name in names:
        columns = [c for c in spark.catalog.listColumns(qualified(database, name)) if not c.isPartition]
        for pos, column in enumerate(columns, start=1):
            rows.append((name, pos, column.name, column.dataType))
    return spark.createDataFrame(
        rows, "table_nm string, position int, column_nm string, data_type string"
    )


def row_counts(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """``(total, table_nm)`` for each named table, counted from storage."""
    parts = [
        read_table(spark, database, name)
        .agg(F.count(F.lit(1)).alias("total"))
        .select("total", F.lit(name).alias("table_nm"))
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
