"""The prefix tree of conversations: what they share, and what serving it once would save.

Every distinct sequence of first turns is a node.  Conversations of equal turns are first
counted as one.  They are then sorted by their turns and cut into shards, so that a subtree
lies within one shard except along the two paths at the shard's edges.  A shard numbers its
distinct prefix digests by a minimal perfect hash and sums counts in flat arrays, from the
deepest nodes up through the slots of their parents.  The nodes at edges, at most two paths
a shard, are summed once more at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import BROADCAST_ROWS, WORD_PATTERN
from starmart.llm.windows import mixed
from starmart.session import checkpointed, shuffle_partitions

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEVELS = 64

_PATH = "array<struct<turn: long, one: long, two: long, words: int>>"
_NODE = {
    "one": pa.int64(),
    "two": pa.int64(),
    "parent_one": pa.int64(),
    "parent_two": pa.int64(),
    "conv_id": pa.int64(),
    "depth": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "words": pa.int64(),
    "ends_sha256": pa.string(),
    "edge": pa.bool_(),
}
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
NO_ENDS = hashlib.sha256(b"").hexdigest()


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: each gets a slot of its own below their number.

    On each level, digests that are alone in their cell take it; the others go on to the
    next level.  The digests are kept by slot, so that every look-up is verified.
    """

    def __init__(self, one: np.ndarray, two: np.ndarray):
        self.levels, taken = [], 0
        left_one, left_two = one, two
        while len(left_one):
            if len(self.levels) == _LEVELS:
                raise ValueError("prefix digests are not distinct")
            cells = self._cells(left_one, left_two, len(self.levels), 2 * len(left_one))
            alone = np.bincount(cells, minlength=2 * len(left_one)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left_one, left_two = left_one[~alone[cells]], left_two[~alone[cells]]
        self.one, self.two = np.empty_like(one), np.empty_like(two)
        slots = self._find(one, two)
        self.one[slots], self.two[slots] = one, two

    @staticmethod
    def _cells(one: np.ndarray, two: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(one + two * _STEP + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def _find(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(one), -1), np.arange(len(one))
        for level, (alone, numbers) in enumerate(self.levels):
            cells = self._cells(one[open_], two[open_], level, len(alone))
            hit = alone[cells]
            slots[open_[hit]] = numbers[cells[hit]]
            open_ = open_[~hit]
        return slots

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        slots = self._find(one, two)
        if not (np.array_equal(self.one[slots], one) and np.array_equal(self.two[slots], two)):
            raise ValueError("a prefix digest is not in the table")
        return slots


def sum_upwards(parents: np.ndarray, depths: np.ndarray, *values: np.ndarray) -> None:
    """Add every node's values to its parent's, from the deepest nodes up; roots have parent -1."""
    order = np.argsort(-depths, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        nodes = nodes[parents[nodes] >= 0]
        for value in values:
            np.add.at(value, parents[nodes], value[nodes])


def _shard_nodes(paths: pa.ListArray, counts: np.ndarray, firsts: np.ndarray, ends: pa.Array) -> pa.RecordBatch:
    """The nodes of a shard's conversations, which are sorted and distinct."""
    lengths = paths.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    turns, rows = paths.flatten(), np.repeat(np.arange(len(lengths)), lengths + 1)
    # one place per turn, and one before the first turn for the root
    starts = np.cumsum(lengths + 1) - lengths - 1
    depths = np.arange(len(rows)) - starts[rows]
    digests = []
    for name in ("one", "two"):
        own = np.zeros(len(rows), np.uint64)
        own[depths > 0] = mixed(turns.field(name).to_numpy().view(np.uint64) + _STEP * depths[depths > 0].astype(np.uint64))
        total = np.cumsum(own)
        digests.append(total - total[starts][rows])
    words = np.zeros(len(rows), np.int64)
    words[depths > 0] = turns.field("words").to_numpy()

    # in sorted order a prefix is new where the conversation before has another one of its length
    before = np.where(rows > 0, starts[rows - 1] + depths, 0)
    known = (rows > 0) & (depths <= lengths[rows - 1])
    known[known] = np.logical_and.reduce([d[known] == d[before[known]] for d in digests])
    table = SlotTable(digests[0][~known], digests[1][~known])
    slots, size = table(*digests), int((~known).sum())

    node_depths, node_words, parents = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, -1)
    node_depths[slots], node_words[slots] = depths, words
    deeper = np.flatnonzero(depths > 0)
    parents[slots[deeper]] = slots[deeper - 1]
    members, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    np.add.at(members, slots, counts[rows])
    np.minimum.at(smallest, slots, firsts[rows])
    edge = np.zeros(size, bool)
    edge[slots[(rows == 0) | (rows == len(lengths) - 1)]] = True

    children = np.zeros(size, np.int64)
    whole = np.flatnonzero(~edge)
    np.add.at(children, parents[whole], 1)
    leaves = ((children == 0) & ~edge).astype(np.int64)
    saved = np.where(edge, 0, (members - 1) * node_words)
    # nodes at edges pass their sums on when those of all shards are known
    sum_upwards(np.where(edge, -1, parents), node_depths, leaves, saved)

    ended = np.full(size, -1)
    ended[slots[starts + lengths]] = np.arange(len(lengths))
    found = {
        "one": table.one.view(np.int64),
        "two": table.two.view(np.int64),
        "parent_one": pa.array(table.one.view(np.int64)[parents], mask=parents < 0),
        "parent_two": pa.array(table.two.view(np.int64)[parents], mask=parents < 0),
        "conv_id": smallest,
        "depth": node_depths,
        # a parent at an edge can have smaller members in other shards
        "parent_conv_id": pa.array(smallest[parents], mask=(parents < 0) | edge[parents]),
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "words": node_words,
        "ends_sha256": ends.take(pa.array(ended, mask=ended < 0)),
        "edge": edge,
    }
    return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in found.values()], names=list(_NODE))


def _edge_nodes(spark: SparkSession, parts: DataFrame) -> tuple[DataFrame, int]:
    """The nodes at the edges of shards, each summed over its shards, and their number.

    Their number is bounded by the shards and the longest conversation, so they are summed
    in arrays on the driver.
    """
    merged = parts.groupBy("one", "two").agg(
        *[F.first(c).alias(c) for c in ("parent_one", "parent_two", "depth", "words")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    table = merged.toArrow()
    at = {key: i for i, key in enumerate(zip(table["one"].to_pylist(), table["two"].to_pylist(), strict=True))}
    keys = zip(table["parent_one"].to_pylist(), table["parent_two"].to_pylist(), strict=True)
    parents = np.array([at.get(key, -1) for key in keys], np.int64)
    held = {c: table[c].to_numpy().copy() for c in ("conv_id", "depth", "words", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    np.add.at(held["n_children"], parents[parents >= 0], 1)
    held["n_leaves"] += held["n_children"] == 0
    # the root has no text, so nothing is saved by sharing it
    held["saved_tokens"] += (held["n_convs"] - 1) * held["words"]
    sum_upwards(parents, held["depth"], held["n_leaves"], held["saved_tokens"])
    columns = {c: table[c] for c in ("one", "two", "ends_sha256")} | held
    columns["parent_conv_id"] = pa.array(held["conv_id"][parents] if len(parents) else [], pa.int64(), mask=parents < 0)
    return spark.createDataFrame(pa.table(columns)), len(parents)


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and id, one row per key and batch with its ids as text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        one, two = batch["one"].to_numpy(), batch["two"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(one) != 0) | (np.diff(two) != 0)]))
        ids = list(map(str, batch["conv_id"].to_pylist()))
        edges = [*starts.tolist(), len(ids)]
        texts = [",".join(ids[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
        firsts = batch.take(pa.array(starts))
        yield pa.RecordBatch.from_arrays(
            [*(firsts[c] for c in ("one", "two", "conv_id", "path")), pa.array(np.diff(edges)), pa.array(texts)],
            names=["one", "two", "conv_id", "path", "n_convs", "ids"],
        )


def _hashed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key, with the hash of all its ids; only one row of ids is held at a time."""
    key, held, digest = None, None, None
    for batch in batches:
        done = []
        columns = [batch[c].to_pylist() for c in ("one", "two", "conv_id", "n_convs", "ids")]
        for row, (one, two, first, count, ids) in enumerate(zip(*columns, strict=True)):
            if (one, two) == key:
                held[1] += count
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*held, digest.hexdigest()))
            key, held, digest = (one, two), [first, count, batch["path"].slice(row, 1)], hashlib.sha256(ids.encode())
        if done:
            yield _distinct_rows(done)
    if key:
        yield _distinct_rows([(*held, digest.hexdigest())])


def _distinct_rows(rows: list[tuple]) -> pa.RecordBatch:
    firsts, counts, paths, ends = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(firsts, pa.int64()), pa.array(counts, pa.int64()), pa.concat_arrays(paths), pa.array(ends)],
        names=["conv_id", "n_convs", "path", "ends"],
    )


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Conversations of equal turns as one row: ``conv_id`` (smallest), ``n_convs``, ``path``, ``ends``.

    ``path`` has a digest and the number of words per turn, ``ends`` is the SHA-256 of the
    ids, ascending and joined by commas.  A hash has to read them in order, so they are
    joined to long texts in parallel first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, role, F.lit(1)).alias("two"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).alias("words"),
    )
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("path"))
    digests = F.transform("path", lambda t: F.struct(t["one"], t["two"]))
    keyed = paths.select("conv_id", "path", F.xxhash64(digests).alias("one"), F.xxhash64(digests, F.lit(1)).alias("two"))
    parts, order = shuffle_partitions(turns.sparkSession), ["one", "two", "conv_id"]
    schema = f"one long, two long, conv_id long, path {_PATH}, n_convs long, ids string"
    joined = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_joined_ids, schema)
    dealt = joined.repartition(parts, "one", "two").sortWithinPartitions(*order)
    return dealt.mapInArrow(_hashed_ids, f"conv_id long, n_convs long, path {_PATH}, ends string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns of the conversations, as one node each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` can name further conversations that have no turns.  Turns are ordered
    by number, null first; those of equal number, repeated rows included, follow in an order
    that depends on their role and text alone.  A null role or text is empty.  Turns
    without a conversation are left out; no conversations give no nodes.

    Per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (words
    that the subtree's conversations repeat after another) and ``ends_sha256`` of the ids of
    conversations that end there.  A conversation's digests are held in one row, its
    texts are not.
    """
    spark = turns.sparkSession
    keys = F.transform("path", lambda t: F.struct(t["one"], t["two"]))
    rows = distinct_conversations(turns, conversations).withColumn("key", keys)
    sorted_rows = rows.repartitionByRange(shuffle_partitions(spark), "key").sortWithinPartitions("key").drop("key")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := [b for b in batches if b.num_rows]) else None
        if table:
            whole = table.combine_chunks().to_batches()[0]
            yield _shard_nodes(whole["path"], whole["n_convs"].to_numpy(), whole["conv_id"].to_numpy(), whole["ends"])

    schema = ", ".join(f"{c} {'boolean' if t == pa.bool_() else 'string' if t == pa.string() else 'long'}" for c, t in _NODE.items())
    nodes = checkpointed(sorted_rows.mapInArrow(run, schema))
    edges, count = _edge_nodes(spark, nodes.where("edge"))
    known = edges.select(F.col("one").alias("parent_one"), F.col("two").alias("parent_two"), F.col("conv_id").alias("edge_conv_id"))
    inner = nodes.where("NOT edge").join(F.broadcast(known) if count <= BROADCAST_ROWS else known, ["parent_one", "parent_two"], "left")
    parent = F.coalesce("parent_conv_id", "edge_conv_id").alias("parent_conv_id")
    found = inner.select(*[parent if c == "parent_conv_id" else c for c in COLUMNS]).unionByName(edges.select(*COLUMNS))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
