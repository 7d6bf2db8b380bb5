"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key divided by its quality weight.  A source's mix
is its documents in key order, repeated from the start until the source's budget of
words is full: complete epochs first, then the documents with the smallest keys.  The
order is held as key ranges with their word counts, so no source is sorted in one task.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import WORD_PATTERN, evaluated_once, small_side
from starmart.session import checkpointed

#: share of the words that a source weighs, by its place in the order of names
WEIGHTS = (5.0, 2.0, 1.0)
#: most times that a document is used
MAX_EPOCHS = 3


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def quality_weight(text: str = "text") -> Column:
    """A weight from 0.1 to 1: the share of characters that are neither digits nor symbols."""
    odd = F.length(text) - F.length(F.translate(text, "0123456789#*$%&|<>{}[]=_\\/~^", ""))
    share = 1 - F.try_divide(odd, F.length(text))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.1))


def _key(weight: Column, *identity: Column) -> Column:
    """An exponential draw divided by the weight; the same in every run for the same row."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *identity), 11) + 0.5) / float(2**53)
    return -F.log(draw) / weight


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """``sizes(source, source_size)`` with ``target``: each source's share of all words.

    Sources take the weights in turn, by code point and null last.  A target stops at
    ``max_epochs`` times the source's size; the excess goes to the others by weight.
    Sources are sorted by the level at which they fill up; the level that spends all
    words is the first one that the next source would not reach.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn(
        "cap", F.col("source_size") * float(max_epochs)
    )
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    spent = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - spent) / open_weight
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("fits", F.col("cap") >= F.col("level") * F.col("weight"))
    reached = F.min(F.when(F.col("fits"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return rows.select(
        "source",
        "source_size",
        F.least(F.col("cap"), F.coalesce(reached["level"] * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _cutoffs(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the complete ``epochs`` and the last key of the started one."""
    targets = targets.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    ).withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = small_side(targets)
    # 1 - exp(-key) spreads the keys evenly over the ranges; with as many ranges as rows in
    # each, both the list of ranges and the range that is sorted grow only with their root
    count = F.lit(max(1, isqrt(rows.count())))
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * count))
    by_key = Window.partitionBy("source").orderBy("range")
    ranges = (
        rows.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_key) - F.col("words"))
    )
    same_source = F.col("r.source").eqNullSafe(F.col("t.source"))
    last = small_side(
        ranges.alias("r")
        .join(targets.alias("t"), same_source)
        .where("before < left AND before + words >= left")
        .select(F.col("r.source").alias("source"), "range", "before", "left")
    )
    inside = Window.partitionBy("r.source").orderBy("key", "size")
    taken = (
        rows.alias("r")
        .join(last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.range") == F.col("l.range")))
        .withColumn("upto", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
        .where("upto <= left")
        .groupBy(F.col("r.source").alias("source"))
        .agg(F.max("key").alias("key"))
    )
    cut = last.alias("l").join(taken.alias("k"), F.col("l.source").eqNullSafe(F.col("k.source")), "left")
    cut = cut.select(
        F.col("l.source").alias("source"), F.col("range").alias("last_range"), F.col("k.key").alias("last_key")
    )
    joined = targets.alias("t").join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
    return joined.select("t.*", "last_range", "last_key", count.alias("ranges"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``epochs``.

    ``size`` counts the row's words; ``epochs`` is how many times the mix uses the whole
    document, from 0 to ``max_epochs``.  A source's words differ from its target by at
    most half of one document.  Null texts have size 0; null sources form one source;
    rows that are equal in id and text are taken together; an empty table stays empty.
    Columns with the names of the added ones are replaced.
    """
    added = ("size", "source_size", "target", "epochs")
    own = [F.col(f"_doc.{c}").alias(c) for c in docs.columns if c not in added]
    rows = docs.select(
        F.struct("*").alias("_doc"),
        F.col(source_col).alias("source"),
        word_count(text_col).alias("size"),
        _key(quality_weight(text_col), F.col(id_col), F.col(text_col)).alias("key"),
    )
    light = checkpointed(rows.select("source", "size", "key"))
    sizes = light.groupBy("source").agg(F.sum("size").alias("source_size"))
    cut = small_side(_cutoffs(light, source_targets(sizes, weights, max_epochs)))
    position = F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges"))
    started = F.coalesce(
        (position < F.col("last_range"))
        | ((position == F.col("last_range")) & (F.col("key") <= F.col("last_key"))),
        F.lit(False),
    )
    return (
        rows.alias("r")
        .join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")), "left")
        .select(
            *own,
            "r.size",
            F.coalesce("source_size", F.lit(0)).alias("source_size"),
            "target",
            evaluated_once((F.col("c.epochs") + started.cast("int")).cast("int")).alias("epochs"),
        )
    )
