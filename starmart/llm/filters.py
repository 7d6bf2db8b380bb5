"""How text filters interact: what each removes, depending on the filters before it.

Five filters are judged once per document and kept as one bit each.  The last, an exact
copy of a document with a smaller id, is an existential self-join: a left-semi join on the
text's hash, the exact text and a smaller id.  Documents are then counted by their
combination of bits, and all orders of the filters are computed from those counts alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import small_side
from starmart.operators.lookups import lookup
from starmart.session import checkpointed

BLANKS = " \t\n\x0b\x0c\r"
#: filters on the text alone, with the condition under which a text fails
TEXT_FILTERS: dict[str, str] = {
    "A": "n_words < 200",
    "B": "100 * n_different < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "has_symbol",
}
#: the filter that rejects copies; its bit follows those of the text filters
COPY_FILTER = "E"
FILTERS = [*TEXT_FILTERS, COPY_FILTER]
COMBINATIONS = 1 << len(FILTERS)
#: copies of one text that a task compares with the first
COPIES_PER_TASK = 20_000

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_chars``, ``hash`` of the text, and ``failures``, a bit per failed text filter."""
    added = {
        "_text": F.coalesce(F.col(text_col), F.lit("")),
        "_trimmed": F.btrim("_text", F.lit(BLANKS)),
        "_words": F.when(F.col("_trimmed") == "", F.array()).otherwise(F.split("_trimmed", r"[\x20\x09-\x0D]+")),
        "n_words": F.size("_words"),
        "n_different": F.size(F.array_distinct("_words")),
        "n_chars": F.length("_text"),
        "n_capitals": F.regexp_count("_text", F.lit("[A-Z]")),
        "has_symbol": F.col("_text").rlike(r"[#$%&*|]"),
        "hash": F.xxhash64("_text"),
    }
    rows = docs
    for name, column in added.items():
        rows = rows.withColumn(name, column)
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(TEXT_FILTERS.values())]
    return rows.select(
        *[c for c in docs.columns if c not in added and c != "failures"], "n_chars", "hash", reduce(add, bits).alias("failures")
    )


def copies(texts: DataFrame, judged: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose exact text a row with a smaller ``id`` has.

    Both tables have an ``id`` and the text's ``hash``.  Only texts whose hash occurs under
    several ids are compared.  Each such group is represented by the row of its smallest
    id; a large group is dealt out over several tasks, each with a copy of that one row.
    """
    groups = (
        judged.where("id IS NOT NULL")
        .groupBy("hash", "n_chars")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("rows"))
        .where("first < last")
        .select("hash", "first", F.floor(F.col("rows") / COPIES_PER_TASK).cast("int").alias("parts"))
    )
    shared = texts.where("id IS NOT NULL").join(small_side(groups), "hash")
    firsts = shared.where("id = first").select(
        F.col("hash").alias("first_hash"),
        F.explode(F.sequence(F.lit(0), "parts")).alias("first_part"),
        F.col("text").alias("first_text"),
        F.col("id").alias("first_id"),
    )
    dealt = shared.withColumn("dealt", F.pmod(F.xxhash64("id"), F.col("parts") + 1).cast("int"))
    earlier = F.expr("hash = first_hash AND dealt = first_part AND text = first_text AND first_id < id")
    return dealt.join(firsts, earlier, "left_semi").select(texts.columns)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per source and combination of failures: ``part, failures, rows, good, toxic``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; a null source or text counts as empty.
    A document without an id has no labels, and is neither a copy nor has copies.  Repeated
    rows are counted as often as they occur.  Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").alias("id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    judged = checkpointed(text_failures(texts).drop("text"))
    copied = copies(texts.withColumn("hash", F.xxhash64("text")), judged)
    marks = copied.select("id", "part", "hash", F.lit(1 << FILTERS.index(COPY_FILTER)).alias("failures"), F.lit(0).alias("rows"))
    found = (
        judged.select("id", "part", "hash", "failures", F.lit(1).alias("rows"))
        .unionByName(marks)
        .groupBy("id", "part", "hash")
        .agg(F.bit_or("failures").alias("failures"), F.sum("rows").alias("rows"))
    )
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    labelled = lookup(found, known, [(F.col("id"), "doc_id")], {"good": "good", "toxic": "toxic"})
    return labelled.groupBy("part", "failures").agg(
        F.sum("rows").alias("rows"),
        *[F.coalesce(F.sum(F.col("rows") * F.col(c)), F.lit(0)).alias(c) for c in ("good", "toxic")],
    )


def _order_weights() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Each order's steps, and per measure the weight that each combination of failures has in it."""
    combination = np.arange(COMBINATIONS)
    size = np.bitwise_count(combination)
    steps, weights = [], {name: [] for name in MEASURES}
    for order in permutations(range(len(FILTERS))):
        before = 0
        for number, at in enumerate(order, start=1):
            steps.append(("".join(FILTERS[i] for i in order), number))
            fails, gone = combination >> at & 1 == 1, combination & before != 0
            before |= 1 << at
            weights["kept"].append(combination & before == 0)
            for name in ("removed", "good_lost", "toxic_lost"):
                weights[name].append(fails & ~gone)
            weights["redundant"].append(fails & gone)
            weights["unique_fails"].append(fails & (size == 1))
            # of all orders, each of a document's failed filters comes first equally often
            weights["shapley"].append(np.where(fails, factorial(len(FILTERS)) // np.maximum(size, 1), 0))
    return steps, {name: np.array(rows, np.int64) for name, rows in weights.items()}


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter removes in every order of the filters, from ``failure_counts``.

    Returns ``part, filter_order, step`` and, for the filter at that step: documents
    ``kept`` after it and ``removed`` by it, ``redundant`` failures that an earlier filter
    had removed, ``unique_fails`` of this filter alone, ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``, the removed summed over all orders.
    """
    columns = ("rows", "good", "toxic")
    per_part = counts.groupBy("part").agg(
        *[
            F.array(*[F.coalesce(F.sum(F.when(F.col("failures") == i, F.col(c))), F.lit(0)) for i in range(COMBINATIONS)]).alias(c)
            for c in columns
        ]
    )
    source = {"good_lost": "good", "toxic_lost": "toxic"}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, weights = _order_weights()
        orders, numbers = pa.array([o for o, _ in steps]), pa.array([n for _, n in steps], pa.int32())
        for batch in batches:
            held = {c: batch[c].flatten().to_numpy().reshape(-1, COMBINATIONS) for c in columns}
            for row, part in enumerate(batch["part"].to_pylist()):
                found = [pa.array(weights[name] @ held[source.get(name, "rows")][row]) for name in MEASURES]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(steps)), orders, numbers, *found], names=["part", "filter_order", "step", *MEASURES]
                )

    return per_part.mapInArrow(run, f"part string, filter_order string, step int, {', '.join(f'{m} long' for m in MEASURES)}")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of the documents' failures; an empty table gives no rows."""
    return audit_orders(failure_counts(docs, labels))
