"""Data-quality operators: counts, repeated keys, domains, rules, profiles.

All of them aggregate with Spark's partial aggregation, so a value that
fills a third of a table is combined map-side before any shuffle, and none
of them collects a group into one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import blank_to, utf8_length

#: rows that one array stands for when counts are expanded to rows
EXPAND_ROWS = 1_000


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table: ``(total, table_nm)``; 0 for an empty one."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("total")).select("total", F.lit(name).alias("table_nm"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_groups(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """One row per member of each group of ``keys`` holding two or more rows.

    The output holds only the keys and the group size, so a grouped count
    expanded ``cnt`` times gives it without a window or a join back.  A large
    group is expanded in blocks, so that no array is as long as the group.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
    before = F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1, F.lit(EXPAND_ROWS).cast("long")))
    blocks = sizes.select(*keys, name, before.alias("_before"))
    left = F.least(F.lit(EXPAND_ROWS), F.col(name) - F.col("_before"))
    return blocks.select(*keys, name, F.explode(F.sequence(F.lit(1).cast("long"), left)).alias("_row")).drop("_row")


def value_domain(df: DataFrame, column: str, blank_label: str) -> DataFrame:
    """Distinct non-NULL values of ``column``, blanks shown as ``blank_label``."""
    return (
        df.where(F.col(column).isNotNull())
        .select(blank_to(column, blank_label).alias(column))
        .distinct()
    )


def all_different(df: DataFrame, key: str) -> bool:
    """Whether no non-NULL value of the whole-number column ``key`` occurs on two rows.

    Each task marks its values in bitmaps of 32,768 neighbouring values, and the bitmaps are
    merged.  Dense ids so cost one bit each in the shuffle, instead of a row each.
    """
    value = F.col(key).cast("long")
    marks = (
        df.where(value.isNotNull())
        .groupBy(F.bitmap_bucket_number(value).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"), F.count(F.lit(1)).alias("n"))
    )
    return marks.where(F.bitmap_count("bits") < F.col("n")).isEmpty()


def key_violations(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """'not_null' and 'unique' rule results for ``key``.

    ``unique`` counts rows whose non-NULL key occurs on another row.  Rows are grouped by
    their key only if the bitmaps of a whole-number key show that some value repeats.
    """
    if isinstance(df.schema[key].dataType, T.IntegralType) and all_different(df, key):
        agg = df.agg(F.count(F.when(F.col(key).isNull(), 1)).alias("not_null"), F.lit(0).alias("unique"))
    else:
        agg = (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
                F.coalesce(
                    F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)
                ).alias("unique"),
            )
        )
    return agg.select(
        F.lit(table).alias("table_nm"),
        F.explode(
            F.array(
                F.struct(F.lit("not_null").alias("rule"), F.col("not_null").cast("long").alias("v")),
                F.struct(F.lit("unique").alias("rule"), F.col("unique").cast("long").alias("v")),
            )
        ).alias("r"),
    ).select(
        "table_nm",
        F.col("r.rule").alias("rule"),
        F.lit(key).alias("column_nm"),
        F.col("r.v").alias("violations"),
    )


def length_violations(df: DataFrame, table: str, limits: Sequence[tuple[str, int]]) -> DataFrame:
    """'max_length' results: non-NULL values longer than the limit in UTF-8 bytes."""
    aggs = [
        F.count(F.when(utf8_length(col) > limit, F.lit(1))).alias(f"_v{i}")
        for i, (col, limit) in enumerate(limits)
    ]
    counted = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(col).alias("column_nm"), F.col(f"_v{i}").cast("long").alias("v"))
            for i, (col, _) in enumerate(limits)
        ]
    )
    return counted.select(F.explode(rows).alias("r")).select(
        F.lit(table).alias("table_nm"),
        F.lit("max_length").alias("rule"),
        F.col("r.column_nm").alias("column_nm"),
        F.col("r.v").alias("violations"),
    )


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, blanks (text only) and distinct non-NULL values.

    The table is unpivoted into ``(column, value)`` pairs and counted per
    pair first, which collapses repeated values map-side; exact distinct
    counts then come from counting the pairs per column.
    """
    fields = df.schema.fields
    pairs = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("c"),
                F.col(f.name).cast("string").alias("v"),
                F.lit(isinstance(f.dataType, T.StringType)).alias("t"),
            )
            for f in fields
        ]
    )
    long = df.select(F.explode(pairs).alias("p")).select("p.c", "p.v", "p.t")
    per_value = long.groupBy("c", "v", "t").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("c").agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(
            F.sum(F.when(F.col("t") & (F.trim("v") == ""), F.col("n"))), F.lit(0)
        ).alias("blank_count"),
        F.count("v").alias("distinct_count"),
    )
    # every row gives one pair per column, so total_rows is the table's size;
    # the column list comes from the schema so an empty table still has rows
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "c string")
    return (
        names.join(stats, "c", "left")
        .select(
            F.lit(table).alias("table_nm"),
            F.col("c").alias("column_nm"),
            F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
            F.coalesce("blank_count", F.lit(0)).cast("long").alias("blank_count"),
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        )
    )
