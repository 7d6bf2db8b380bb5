"""Dense surrogate keys that do not depend on how the data is split.

A global ``row_number()`` window has no partition key, so Spark runs it in a
single task.  Instead the rows are range-partitioned on the full sort key
(Spark samples the key to pick balanced bounds), sorted inside each
partition, and numbered locally with ``monotonically_increasing_id``.  The
numbered rows are checkpointed so that both passes below see the same
partitioning, then each partition's row count is turned into a running
offset.  Only one number per partition reaches the driver, so what it
handles is bounded by the partition count, not by the data.

The id of a row is its 0-based position in the requested order, exactly as
``row_number() OVER (ORDER BY ...) - 1`` would give it, with NULLs after all
values and text compared by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpointed, remember_rows, shuffle_partitions

_PART = "_sk_part"
_MID = "_sk_mid"


def _order(cols: Sequence) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def surrogate_key(
    df: DataFrame,
    order: Sequence,
    id_col: str = "id",
    start: int = 0,
    partitions: int | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``id_col``: ``start`` plus the row's position in ``order``.

    ``order`` lists column names (ascending, NULLs last) or sort Columns;
    ``drop`` names sort-only columns to leave out of the result.
    Rows that tie on every sort column get consecutive ids in an unspecified
    order, so sort on a unique key where ids must be reproducible.
    """
    keep = [c for c in df.columns if c not in drop]
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    sort_cols = _order(order)
    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    tagged = checkpointed(tagged)
    # one small row per partition: the list is bounded by the partition count
    sizes = dict(tagged.groupBy(_PART).count().collect())
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    # monotonically_increasing_id puts the partition index in the upper bits
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col(_PART) + 1)
    out = tagged.withColumn(id_col, (F.lit(start) + offset + local).cast("long")).select(id_col, *keep)
    remember_rows(out, total)
    return out
