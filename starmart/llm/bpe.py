"""Byte-level BPE encoding and decoding with padded numpy matrices.

A text is cut by the split pattern, and every piece is merged by itself.  Pieces that
are new to a worker are sorted by length and laid out as the rows of padded matrices;
in each round every row merges its leftmost pair of least rank and closes the gap.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import slices

#: cuts texts into contractions, words, numbers, symbols and blanks
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: longer pieces are merged one at a time with a heap, whose work grows by n log n
MATRIX_BYTES = 256
#: cells of a matrix
MATRIX_CELLS = 1 << 20
#: pieces that a worker remembers
MEMORY_PIECES = 400_000
NO_RANK = np.int32(2**31 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Ranks of token pairs in an open-addressing hash table that is read by whole arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        size = 1 << max(4, (4 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - size.bit_length() + 1)
        self.keys = np.full(size, -1, np.int64)
        self.ranks = np.full(size, NO_RANK, np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        ranks = np.array(list(pairs.values()), np.int32)
        slots, self.probes = self._slots(keys), 0
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], ranks[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, ranks, slots = keys[rest], ranks[rest], (slots[rest] + 1) % size
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _MIX) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NO_RANK``."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return found


class ByteBpe:
    """Encodes and decodes with the ranks of a vocabulary: a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(
            {
                (ranks[token[:at]], ranks[token[at:]]): rank
                for token, rank in ranks.items()
                for at in range(1, len(token))
                if token[:at] in ranks and token[at:] in ranks
            }
        )
        self.known: dict[str, bytes] = {}

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Merge pieces of two or more bytes, sorted by length, as rows of one matrix."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths[-1])
        inside = np.arange(width) < lengths[:, None]
        tokens = np.full(inside.shape, -1, np.int32)
        tokens[inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full((len(pieces), width - 1), NO_RANK, np.int32)
        pair = inside[:, 1:]
        rank[pair] = self.pairs.find(tokens[:, :-1][pair], tokens[:, 1:][pair])
        out: list[bytes] = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(rows)), at]
            done = best == NO_RANK
            if done.any():
                for row, ids in zip(rows[done].tolist(), tokens[done], strict=True):
                    out[row] = ids[ids >= 0].astype("<u4").tobytes()
                rows, tokens, rank, at, best = (x[~done] for x in (rows, tokens, rank, at, best))
                if not len(rows):
                    break
            each = np.arange(len(rows))
            tokens[each, at] = best
            # every row loses the second token of its pair, so the rows keep equal widths
            keep = np.ones(tokens.shape, bool)
            keep[each, at + 1] = False
            tokens = tokens[keep].reshape(len(rows), -1)
            keep = np.ones(rank.shape, bool)
            keep[each, at] = False
            rank = rank[keep].reshape(len(rows), -1)
            for first in (at - 1, at):
                there = np.flatnonzero((first >= 0) & (first < rank.shape[1]))
                left, right = tokens[there, first[there]], tokens[there, first[there] + 1]
                new = np.where(right >= 0, self.pairs.find(left, np.maximum(right, 0)), NO_RANK)
                rank[there, first[there]] = new
            if not rank.shape[1]:
                rank = np.full((len(rows), 1), NO_RANK, np.int32)
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece: a heap holds its pairs by rank and place."""
        ids, n = self.bytes[np.frombuffer(piece, np.uint8)].tolist(), len(piece)
        ends = list(range(1, n + 1))
        starts = list(range(-1, n - 1))
        first = self.pairs.find(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, at, at + 2) for at, rank in enumerate(first) if rank != NO_RANK]
        heapq.heapify(heap)
        # ends[i] is the start of the token after the one at i; ids[i] is None once merged away
        while heap:
            rank, at, end = heapq.heappop(heap)
            middle = ends[at] if ids[at] is not None else n
            if ids[at] is None or middle >= n or ends[middle] != end:
                continue
            ids[at], ids[middle], ends[at] = rank, None, end
            if end < n:
                starts[end] = at
                new = self.ranks.get(piece[at : ends[end]])
                if new is not None:
                    heapq.heappush(heap, (new, at, ends[end]))
            if starts[at] >= 0:
                new = self.ranks.get(piece[starts[at] : end])
                if new is not None:
                    heapq.heappush(heap, (new, starts[at], end))
        return np.array([i for i in ids if i is not None], "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        todo: list[tuple[int, str, bytes]] = []
        for piece in pieces:
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is not None:
                self.known[piece] = np.array([whole], "<u4").tobytes()
            elif len(data) > MATRIX_BYTES:
                self.known[piece] = self._merge_long(data)
            else:
                todo.append((len(data), piece, data))
        todo.sort(key=lambda item: item[0])
        at = 0
        while at < len(todo):
            # rows of about the same length share a matrix, so that little of it is padding
            upto = at + 1
            while upto < len(todo) and todo[upto][0] <= todo[at][0] + 2 and (upto - at) * todo[upto][0] < MATRIX_CELLS:
                upto += 1
            rows = todo[at:upto]
            merged = self._merge_rows([data for _, _, data in rows])
            self.known.update(zip([piece for _, piece, _ in rows], merged, strict=True))
            at = upto

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        pieces = [self.split.findall(text) for text in texts]
        new = {piece for found in pieces for piece in found if piece not in self.known}
        if new:
            if len(self.known) + len(new) > MEMORY_PIECES:
                self.known.clear()
                new = {piece for found in pieces for piece in found}
            self._learn(sorted(new))
        known = self.known
        return [b"".join([known[piece] for piece in found]) for found in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids, written as ``encode`` does, stand for."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from the lines of a vocabulary file: a token in base 64, a blank and its rank."""
    lines = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def load(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The encoder of a vocabulary file, kept for the life of the worker."""
    with open(path, "rb") as file:
        return ByteBpe(parse_ranks(file.read()), pattern)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (binary).

    ``decoded`` are the bytes that the ids give back.  Null texts count as empty and have
    no ids; columns of these names are replaced.  The vocabulary file is read on every
    executor from ``ranks_path``.
    """
    own = [c for c in docs.columns if c not in ("ids", "decoded")]
    rows = docs.select(F.struct(*own).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in slices(batches):
            ids = bpe.encode(batch["text"].to_pylist())
            decoded = [bpe.decode(x) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                names=["doc", "ids", "decoded"],
            )

    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, ids binary, decoded binary"
    return rows.mapInArrow(run, schema).select("doc.*", "ids", "decoded")
