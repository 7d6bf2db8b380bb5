"""Dimension lookups: natural key to surrogate id, or id to label.

Every lookup is a left outer equi-join, so unmatched rows are kept and NULL
keys never match.  A dimension is broadcast only after its row count has been
checked against ``max_broadcast_rows``; larger ones fall back to a shuffle
join.

In a shuffle join all rows with one key reach the same task.  Two kinds of rows
are therefore kept off their key's task, without changing the result:

* rows with a NULL key part, which cannot match;
* rows with a key so frequent that it holds more than one task's even share.
  Spark's frequent-items sketch finds these keys, and their members are
  broadcast, after a check of their number, and matched before the shuffle.

Both kinds get a salt, a hash of the whole row, as a further part of the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import shuffle_partitions, small_enough

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
#: the most keys that are looked for as frequent, and counters the sketch keeps for each
MAX_FREQUENT_KEYS = 10_000
COUNTERS_PER_KEY = 10


def frequent_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Hashes of the keys that each hold more than one shuffle task's even share of ``df``.

    The sketch counts at most the session's number of shuffle partitions as frequent, so the
    list is bounded by that number, not by the data.  Keys with a NULL part are left out.
    """
    tasks = min(shuffle_partitions(df.sparkSession), MAX_FREQUENT_KEYS)
    hashed = df.dropna(subset=list(keys)).select(F.xxhash64(*keys).alias("key"))
    top = F.expr(f"approx_top_k(key, {tasks}, {tasks * COUNTERS_PER_KEY})")
    found = hashed.agg(top.alias("top"), F.count("key").alias("n")).first()
    return [item["item"] for item in found["top"] if item["count"] * tasks > found["n"]]


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[Column, str]],
    take: dict[str, str],
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``dim`` on ``(fact expression, dim column)`` pairs.

    ``take`` maps dimension columns to output names.  A fact row that matches
    several dimension rows appears once per match, as in SQL.
    """
    keys = [f"_lk{i}" for i in range(len(on))]
    broadcastable = small_enough(dim, max_broadcast_rows)
    left = df.select("*", *[expr.alias(k) for (expr, _), k in zip(on, keys)])
    right = dim.select(
        *[F.col(dcol).alias(f"_rk{i}") for i, (_, dcol) in enumerate(on)],
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k) == F.col(f"_rk{i}")
        cond = c if cond is None else cond & c
    out_cols = [*df.columns, *take.values()]

    if broadcastable:
        return left.join(F.broadcast(right), cond, "left").select(*out_cols)

    names = list(take.values())
    alone = reduce(or_, [F.col(k).isNull() for k in keys])
    members = [f"_rk{i}" for i in range(len(on))]
    # equal values hash alike only if they are of one type
    same_types = [left.schema[k].dataType for k in keys] == [right.schema[m].dataType for m in members]
    hot = frequent_keys(left, keys) if same_types else []
    frequent = right.where(F.xxhash64(*members).isin(hot))
    early = bool(hot) and small_enough(frequent, max_broadcast_rows)
    if early:
        found = frequent.select(*members, *[F.col(n).alias(f"_hot{i}") for i, n in enumerate(names)])
        left = left.join(F.broadcast(found), cond, "left").drop(*members)
        right = right.where(~F.xxhash64(*members).isin(hot))
        alone = alone | F.xxhash64(*keys).isin(hot)
    left = left.withColumn("_lsalt", F.when(alone, F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("long")))
    # always 0, but computed: Spark would take a constant out of the join's keys
    right = right.withColumn("_rsalt", F.pmod(F.xxhash64(*members), F.lit(1).cast("long")))
    joined = left.join(right, cond & (F.col("_lsalt") == F.col("_rsalt")), "left")
    taken = [F.coalesce(f"_hot{i}", n).alias(n) if early else F.col(n) for i, n in enumerate(names)]
    return joined.select(*df.columns, *taken)


def lines_of_files(lines: DataFrame, files: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The lines whose ``file_name`` is in ``files``; few names are sent to the lines, which then stay in place."""
    names = files.select("file_name")
    few = small_enough(names, max_broadcast_rows)
    return lines.join(F.broadcast(names) if few else names, "file_name", "left_semi")


def lowest_id_per(dim: DataFrame, level: str, id_col: str = "id") -> DataFrame:
    """One row per ``level`` value with the lowest id standing for the group."""
    return dim.groupBy(level).agg(F.min(id_col).alias(id_col))


def ids_by_prefix(dim: DataFrame, label: str, n: int, id_col: str = "id") -> DataFrame:
    """Project each member to the first ``n`` characters of its label."""
    return dim.select(id_col, F.substring(label, 1, n).alias(label))
