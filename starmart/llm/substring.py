"""Removal of repeated word windows, with a count-min sketch as prefilter.

A first pass sketches how often windows occur.  To keep the sketch short it counts each
window's anchor, the run of ``ANCHOR_WORDS`` words in it with the least hash: windows of
equal words have equal anchors, and neighbours mostly share theirs.  A sketch never
counts too low, so the second pass, which groups exactly the windows estimated to
repeat, loses none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import slices, text_bytes
from starmart.llm.windows import batch_word_hashes, mixed, running, window_hashes
from starmart.session import shuffle_partitions

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
#: cells of a sketch row, as powers of two: at least, at most (64 MB for both rows), and in a segment
LEAST_BITS, MOST_BITS, SEGMENT_BITS = 16, 28, 16
_ROW_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
HELD_ANCHORS = 2_000_000


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((anchors * _ROW_FACTORS[row]) >> np.uint64(64 - bits)).astype(np.int64)


class Windows:
    """The windows of a batch of texts; ``inside`` marks those within one text."""

    def __init__(self, texts: list[bytes], size: int, anchor: int):
        self.words, self.counts = batch_word_hashes(texts)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.first = np.cumsum(self.counts) - self.counts
        count = max(0, len(self.words) - size + 1)
        self.inside = self.text[:count] == self.text[size - 1 :]
        self.grams = window_hashes(self.words, anchor)
        self.width = size - anchor + 1
        self.anchors = running(self.grams, self.width, np.minimum)[:count]

    def anchor_places(self) -> np.ndarray:
        """The anchors of all windows, each place in the texts once."""
        if not len(self.inside):  # too few words for a window
            return self.grams[:0]
        pad = np.zeros(self.width - 1, np.uint64)
        own = np.concatenate([pad, np.where(self.inside, self.anchors, 0).astype(np.uint64), pad])
        best = running(own, self.width, np.maximum)
        return self.grams[: len(best)][(best == self.grams[: len(best)]) & (best > 0)]


def repeat_sketch(texts: DataFrame, bits: int, size: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> np.ndarray:
    """Cells of both sketch rows that were counted twice or more, as packed bits.

    Every task sketches its own texts; the sketches are merged segment by segment.
    """
    segments = 1 << max(0, bits - SEGMENT_BITS)
    length = 1 << min(bits, SEGMENT_BITS)

    def counted(anchors: np.ndarray) -> pa.RecordBatch:
        parts, cells = [], []
        for row in range(len(_ROW_FACTORS)):
            found, times = np.unique(_cells(anchors, row, bits), return_counts=True)
            marked = ((found % length) << 1 | (times > 1)).astype("<u4")
            numbers, starts = np.unique(found // length, return_index=True)
            parts += (numbers + row * segments).tolist()
            cells += [part.tobytes() for part in np.split(marked, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(cells, pa.binary())], names=["part", "cells"])

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in slices(batches):
            held.append(Windows(text_bytes(batch["text"]), size, anchor).anchor_places())
            count += len(held[-1])
            if count > HELD_ANCHORS:
                yield counted(np.concatenate(held))
                held, count = [], 0
        if count:
            yield counted(np.concatenate(held))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch["part"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                seen = once.setdefault(part, np.zeros(length, bool))
                again = twice.setdefault(part, np.zeros(length, bool))
                marked = np.frombuffer(data, "<u4")
                cells = marked >> 1
                again[cells] |= seen[cells] | (marked & 1).astype(bool)
                seen[cells] = True
        if twice:
            packed = [np.packbits(cells).tobytes() for cells in twice.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int64()), pa.array(packed)], names=["part", "cells"])

    merged = (
        texts.select("text")
        .mapInArrow(sketch, "part long, cells binary")
        .repartition(shuffle_partitions(texts.sparkSession), "part")
        .mapInArrow(merge, "part long, cells binary")
    )
    whole = np.zeros((len(_ROW_FACTORS) * segments, length // 8), np.uint8)
    for batch in merged.toArrow().to_batches():  # bounded by the cells of the sketch
        for part, data in zip(batch["part"].to_pylist(), batch["cells"], strict=True):
            whole[part] = np.frombuffer(data.as_buffer(), np.uint8)
    return whole.reshape(len(_ROW_FACTORS), -1)


def _estimated_repeated(sketch: np.ndarray, anchors: np.ndarray, bits: int) -> np.ndarray:
    found = np.ones(len(anchors), bool)
    for row in range(len(sketch)):
        cells = _cells(anchors, row, bits)
        found &= (sketch[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def _firsts(windows: Windows, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the places hold the first window of their words in their text."""
    keys = hashes ^ mixed(windows.text[places].astype(np.uint64) + np.uint64(1))
    first = np.zeros(len(places), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _ask(windows: Windows, batch: pa.RecordBatch, places: np.ndarray, size: int) -> pa.RecordBatch:
    """Rows for the windows at ``places``, each the first of its words in its text.

    Where the batch itself has an earlier document with the same window, the row is marked
    ``later`` and dealt out by its place, so that a window that many documents share does
    not gather all of them in one task.
    """
    one = window_hashes(windows.words, size)[places]
    two = window_hashes(windows.words, size, salt=1)[places]
    text = windows.text[places]
    rank = pc.rank(batch["id"], null_placement="at_end", tiebreaker="dense").to_numpy().astype(np.int64)[text]
    order = np.lexsort((rank, two, one))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
    later = np.empty(len(order), bool)
    later[order] = rank[order] > rank[order][new][np.cumsum(new) - 1]
    start = places - windows.first[text]
    one, two = np.where(later, mixed(one + rank.astype(np.uint64)), one), np.where(later, 0, two).astype(np.uint64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(one.view(np.int64)),
            pa.array(two.view(np.int64)),
            batch["id"].take(pa.array(text, mask=later)),
            batch["doc"].take(pa.array(text)),
            pa.array(start.astype(np.int32)),
            pa.array(later),
        ],
        names=["one", "two", "id", "doc", "start", "later"],
    )


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by window and id, those whose window an earlier document has."""
    last, first_id = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        one, two = batch["one"].to_numpy(), batch["two"].to_numpy()
        marked = batch["later"].to_numpy(zero_copy_only=False)
        new = np.ones(len(one), bool)
        new[1:] = (np.diff(one) != 0) | (np.diff(two) != 0)
        goes_on = (one[0], two[0]) == last
        firsts = batch["id"].filter(pa.array(new))
        if goes_on:
            firsts = pa.concat_arrays([first_id, firsts.slice(1)])
        earliest = firsts.take(pa.array(np.cumsum(new) - 1))
        other = pc.fill_null(pc.not_equal(batch["id"], earliest), False)
        unnamed = pc.and_(pc.is_null(batch["id"]), pc.is_valid(earliest))
        later = pa.array(marked | pc.or_(other, unnamed).to_numpy(zero_copy_only=False))
        last, first_id = (one[-1], two[-1]), firsts.slice(len(firsts) - 1)
        yield pa.RecordBatch.from_arrays(
            [batch["doc"].filter(later), batch["start"].filter(later)], names=["doc", "start"]
        )


def _later_starts(rows: DataFrame, bits: int, size: int, anchor: int) -> DataFrame:
    """``(doc, starts)``: a text's windows whose words an earlier document has, its own repeats left out."""
    spark = rows.sparkSession
    sketch = spark.sparkContext.broadcast(repeat_sketch(rows, bits, size, anchor))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            windows = Windows(text_bytes(batch["text"]), size, anchor)
            places = np.flatnonzero(windows.inside)
            places = places[_estimated_repeated(sketch.value, windows.anchors[places], bits)]
            kept = _firsts(windows, places, window_hashes(windows.words, size)[places])
            yield _ask(windows, batch, places[kept], size)

    asked = rows.mapInArrow(run, f"one long, two long, id {kind}, doc long, start int, later boolean")
    order = ["one", "two", F.col("id").asc_nulls_last()]
    later = (
        asked.repartition(shuffle_partitions(spark), "one")
        .sortWithinPartitions(*order)
        .mapInArrow(_answer, "doc long, start int")
    )
    return later.groupBy("doc").agg(F.collect_list("start").alias("starts"))


def remove_repeated_windows(
    docs: DataFrame,
    size: int = WINDOW_WORDS,
    anchor: int = ANCHOR_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the text without repeated windows.

    A word is removed if it lies in a window of ``size`` words that also starts earlier: in
    a document with a smaller id, or further up in the same text.  Windows are judged on the
    texts as given.  ``kept`` joins the other words by one blank.  Null texts have no words;
    rows without an id come after all others and do not remove words from each other, nor do
    repeated rows; shorter texts stay whole.  Columns with the names of the added ones are
    replaced.
    """
    own = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    rows = docs.select(
        F.struct(*own).alias("row"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc"),
    )
    length = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(int(length // 8).bit_length(), LEAST_BITS), MOST_BITS)
    starts = _later_starts(rows.select("id", "text", "doc"), bits, size, anchor)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = text_bytes(batch["text"])
            windows = Windows(texts, size, anchor)
            places = np.flatnonzero(windows.inside)
            again = places[~_firsts(windows, places, window_hashes(windows.words, size)[places])]
            lists = batch["starts"]
            filled = np.diff(np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
            shared = lists.flatten().to_numpy() + np.repeat(windows.first, filled)
            edges = np.zeros(len(windows.words) + 1, np.int64)
            np.add.at(edges, np.concatenate([again, shared]), 1)
            np.add.at(edges, np.concatenate([again, shared]) + size, -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed, kept = [], []
            for text, first, count in zip(texts, windows.first.tolist(), windows.counts.tolist(), strict=True):
                out = gone[first : first + count]
                words = text.split()
                removed.append(int(out.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~out).tolist()] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(windows.counts), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["row", "n_words", "n_removed", "kept"],
            )

    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    joined = rows.select("row", "text", "doc").join(starts, "doc", "left").select("row", "text", "starts")
    return joined.mapInArrow(run, schema).select("row.*", "n_words", "n_removed", "kept")

