"""SimHash near-duplicate groups, found through tables of distances to reference fingerprints.

Two fingerprints are linked when few of their 64 bits differ.  By the triangle
inequality, linked fingerprints are about equally far from any third one, so a table
of distances to reference fingerprints discards most pairs before their bits are
compared.  Pairs are only looked at inside buckets of fingerprints that agree in
whole blocks of bits: with ``max_bits + 2`` blocks, any linked pair agrees in two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import slices, text_bytes
from starmart.llm.components import connected_components
from starmart.session import checkpointed, shuffle_partitions

HASH_SEED = 42
#: reference fingerprints whose distances are tabulated
REFERENCES = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)
#: most fingerprints of a bucket that are compared in one group
BUCKET_ROWS = 500_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    Letters A-Z are lower-cased.  A text with fewer words is one shingle; one
    without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    k = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(joined[start:end], HASH_SEED)
            for start, end in zip(starts[: len(words) - k].tolist(), ends[k:].tolist(), strict=True)
        ],
        dtype=">u8",
    )
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8)).reshape(-1, 64)
        total += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * total > len(hashes)).tobytes(), "big")


def fingerprints(
    docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, bits)`` per row, ``bits`` being the fingerprint as a signed long; null text is empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(text, shingle_words) for text in text_bytes(batch["text"])]
            bits = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(bits)], names=["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def _block_masks(max_bits: int) -> list[int]:
    """Masks over two of ``max_bits + 2`` blocks; linked fingerprints agree under one at least."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def _bucket_links(
    bits: np.ndarray, table: np.ndarray, nodes: list, max_bits: int
) -> Iterator[tuple]:
    """Links that join the members of one bucket as all its close pairs would.

    Every member is compared once with the members not reached so far, so a dense
    bucket is linked in few comparisons and never yields more links than members.
    """
    left = np.arange(len(bits))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.abs(table[left] - table[x]).max(axis=1) <= max_bits
            near[near] = np.bitwise_count(bits[left[near]] ^ bits[x]) <= max_bits
            for y in left[near].tolist():
                yield nodes[x], nodes[y]
                queue.append(y)
            left = left[~near]


def _links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[tuple]:
    """Links of a stream of rows ``(bucket, part, bits, node)`` that is sorted by bucket and part."""
    held: list[pa.RecordBatch] = []

    def finish(rows: pa.Table) -> Iterator[tuple]:
        bucket, part = rows["bucket"].to_numpy(), rows["part"].to_numpy()
        change = (np.diff(bucket) != 0) | (np.diff(part) != 0)
        starts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(bucket)]])
        bits = rows["bits"].to_numpy().view(np.uint64)
        sizes = np.diff(starts)
        pair = starts[:-1][sizes == 2]
        close = pair[np.bitwise_count(bits[pair] ^ bits[pair + 1]) <= max_bits]
        nodes = rows["node"]
        yield from zip(nodes.take(close).to_pylist(), nodes.take(close + 1).to_pylist(), strict=True)
        for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            own = bits[start : start + size]
            table = np.bitwise_count(own[:, None] ^ REFERENCES).astype(np.int8)
            members = nodes.slice(start, size).to_pylist()
            yield from _bucket_links(own, table, members, max_bits)

    for batch in batches:
        if not batch.num_rows:
            continue
        key = (batch["bucket"].to_numpy(), batch["part"].to_numpy())
        same = (key[0] == key[0][-1]) & (key[1] == key[1][-1])
        last = int(np.argmax(same))
        if last or (held and held[-1]["bucket"][-1] != batch["bucket"][0]) or (
            held and held[-1]["part"][-1] != batch["part"][0]
        ):
            yield from finish(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from finish(pa.Table.from_batches(held))


def near_duplicate_links(
    nodes: DataFrame, max_bits: int = 4, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Links ``(a, b)`` between ``nodes(bits, node)`` that connect what all close pairs connect.

    ``bits`` must be distinct.  A bucket of more than ``bucket_rows`` fingerprints is cut
    into parts, and each pair of parts is compared in a group of its own.
    """
    masks = _block_masks(max_bits)
    keys = nodes.select(
        "bits",
        "node",
        F.explode(
            F.array(*[F.xxhash64(F.lit(n), F.col("bits").bitwiseAND(_signed(m))) for n, m in enumerate(masks)])
        ).alias("bucket"),
    )
    large = keys.groupBy("bucket").agg(F.count("*").alias("rows")).where(F.col("rows") > bucket_rows)
    parts = F.coalesce(F.ceil(F.col("rows") / bucket_rows), F.lit(1)).cast("int")
    own, other = F.pmod(F.xxhash64("bits"), parts), F.col("other")
    rows = (
        keys.join(large, "bucket", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "bucket",
            (F.least("own", other) * 1_000_000 + F.greatest("own", other)).cast("long").alias("part"),
            "bits",
            "node",
        )
        .repartition(shuffle_partitions(nodes.sparkSession), "bucket", "part")
        .sortWithinPartitions("bucket", "part")
    )
    kind = nodes.schema["node"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, types = [], [], None

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, types), pa.array(b, types)], names=["a", "b"])

        def seen() -> Iterator[pa.RecordBatch]:
            nonlocal types
            for batch in batches:
                types = batch.schema.field("node").type
                yield batch

        for x, y in _links(seen(), max_bits):
            a.append(x)
            b.append(y)
            if len(a) >= 50_000:
                yield full()
                a, b = [], []
        if a:
            yield full()

    return rows.mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, bits, component)`` per row: its fingerprint and the smallest id it is linked to.

    Fingerprints that differ in at most ``max_bits`` bits are linked, also through
    others.  Rows without words or with null text have fingerprint zero and are linked
    like any other; repeated rows give repeated results; a row without an id links
    nothing and has a null component.  An empty table gives an empty result.
    """
    rows = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    nodes = checkpointed(
        rows.where(F.col("id").isNotNull()).groupBy("bits").agg(F.min("id").alias("node"))
    )
    components = connected_components(near_duplicate_links(nodes, max_bits))
    known = nodes.join(components, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component")
    )
    return rows.join(known, "bits", "left").select(
        "id", "bits", F.when(F.col("id").isNotNull(), F.col("component")).alias("component")
    )
