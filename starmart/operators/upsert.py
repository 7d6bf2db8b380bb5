"""Keep the current version of each key: the latest row wins.

The winner of each key is found with one grouped ``max`` over a struct that
leads with the ordering columns, so Spark combines rows map-side before the
shuffle; a key holding a third of all rows never reaches one task whole.
Merging is idempotent: applying the same rows again, in any grouping, gives
the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order``, then in its other columns.

    NULL ordering values count as older than any value.  Exact repeats
    collapse into one row.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def upsert(current: DataFrame | None, delta: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The table after merging ``delta`` into ``current`` (latest row wins)."""
    rows = delta if current is None else current.unionByName(delta)
    return latest_per_key(rows, keys, order)
