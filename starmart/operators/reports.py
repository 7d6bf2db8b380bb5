"""Generic counting operators used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence, name: str = "total") -> DataFrame:
    """Rows per group of columns or expressions (NULL is its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str = "total") -> DataFrame:
    """One row with the row count; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a bounded, distributed top-k)."""
    return df.orderBy(*order).limit(k)


def side_by_side(df: DataFrame, row_key: str, column_key: str, columns: dict[str, str]) -> DataFrame:
    """Counts per ``row_key`` with one output column per ``column_key`` value."""
    values = list(columns)
    pivoted = df.groupBy(row_key).pivot(column_key, values).agg(F.count(F.lit(1)))
    return pivoted.select(
        row_key,
        *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(out) for v, out in columns.items()],
    )


def partition_count(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Every row with the size of its group, without a window.

    A window over a hot key would put the whole group in one task; a grouped
    count followed by a null-safe join back keeps that work partial.
    """
    sizes = df.groupBy(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias(name)
    )
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_g{i}"))
        cond = c if cond is None else cond & c
    return df.join(sizes, cond, "inner").select(*df.columns, name)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, buckets: int = 64, bucket_by: Sequence[str] = ()
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, exactly, in two stages.

    A window over the group alone would send a whole group to one task.
    Rows are first ranked within ``(group, hash bucket)`` sub-groups, which
    keeps at most ``k`` rows per bucket; the final ranking then sees at most
    ``k * buckets`` rows per group.  ``order`` must be a total order.
    """
    from pyspark.sql import Window

    spread_by = list(bucket_by) or [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(buckets))
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)
