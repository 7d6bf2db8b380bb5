"""Token ids in binary files, each id in the fewest bits that hold the vocabulary.

A file holds the documents of one range of ids, in order: blocks of packed ids, then an
index and its length.  The index lists every document's id and first position and every
block's offset, so a reader unpacks only the blocks it needs, each as one numpy array.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import files
from starmart.llm.common import slices
from starmart.session import checkpointed, shuffle_partitions

BLOCK_IDS = 1 << 16
#: words whose ids a worker remembers
MEMORY_WORDS = 800_000
#: characters that often close a word
PUNCTUATION = ".,;:!?#$%&*"
#: separators that Python takes for blanks and tokenizers do not
_ODD_BLANKS = re.compile("[\x1c-\x1f]")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids side by side in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``pack``'s bytes."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = flat.reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").reshape(-1)


class Writer:
    """Writes documents' ids to one file."""

    def __init__(self, folder: str, bits: int):
        self.uri, self.out = files.create(folder, ".ids")
        self.bits, self.held, self.waiting = bits, [], 0
        self.doc_ids, self.starts, self.offsets = [], [0], [0]

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.held.append(ids)
        self.waiting += len(ids)
        if self.waiting >= BLOCK_IDS:
            self._blocks(last=False)

    def _blocks(self, last: bool) -> None:
        ids = np.concatenate([*self.held, np.empty(0, np.uint32)])
        whole = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            data = pack(ids[at : min(at + BLOCK_IDS, whole)], self.bits)
            self.out.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.held, self.waiting = [ids[whole:]], len(ids) - whole

    def close(self, id_type: pa.DataType) -> int:
        """Write the index; the number of ids in the file."""
        self._blocks(last=True)
        sink = pa.BufferOutputStream()
        index = pa.record_batch(
            [
                pa.array([self.doc_ids], pa.list_(id_type)),
                pa.array([self.starts], pa.list_(pa.int64())),
                pa.array([self.offsets], pa.list_(pa.int64())),
                pa.array([self.bits]),
            ],
            names=["ids", "starts", "offsets", "bits"],
        )
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_batch(index)
        footer = sink.getvalue()
        self.out.write(footer)
        self.out.write(len(footer).to_bytes(8, "little"))
        self.out.close()
        return self.starts[-1]


class Reader:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        self.file = files.open_file(uri)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        index = pa.ipc.open_stream(self.file.read_at(length, size - 8 - length)).read_all()
        self.doc_ids = index["ids"][0].values
        self.starts, self.offsets = (index[c][0].values.to_numpy() for c in ("starts", "offsets"))
        self.bits = index["bits"][0].as_py()
        self.block, self.held = -1, np.empty(0, np.uint32)

    def _read(self, block: int) -> np.ndarray:
        if block != self.block:
            start, end = self.offsets[block : block + 2].tolist()
            count = min(BLOCK_IDS, int(self.starts[-1]) - block * BLOCK_IDS)
            self.block, self.held = block, unpack(self.file.read_at(end - start, start), self.bits, count)
        return self.held

    def document(self, number: int) -> np.ndarray:
        """The ids of the document at this place in the file."""
        start, end = self.starts[number : number + 2].tolist()
        parts = [
            self._read(block)[max(0, start - block * BLOCK_IDS) : end - block * BLOCK_IDS]
            for block in range(start // BLOCK_IDS, -(-end // BLOCK_IDS))
        ]
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)


class WordIds(dict):
    """The ids of each word, encoded when it is first looked up.

    Most new words are spelled from parts that are known or cheap: capitals as small letters,
    closing punctuation by itself if it follows a letter (a capital can become a small letter
    and a mark, which stays with the punctuation), and plain words by the model alone, where the tokenizer's
    first steps would leave them as they are.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.plain = self._pieces(ascii_lowercase) == [ascii_lowercase]
        self.lowers = self._pieces(ascii_uppercase) == [ascii_lowercase]
        self.ends = "".join(c for c in PUNCTUATION if self._pieces(f"a{c}") == ["a", c])

    def _pieces(self, text: str) -> list[str]:
        """What the model is given for a text."""
        second = self.tokenizer.pre_tokenizer
        return [piece for piece, _ in second.pre_tokenize_str(self._normalized(text))] if second else []

    def _normalized(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def __missing__(self, word: str) -> bytes:
        letters = word.isalpha()
        stem = word if letters else word.rstrip(self.ends)
        if letters and word.isascii() and self.lowers and not word.islower():
            ids = self[word.lower()]
        elif letters and word.isascii() and self.plain and word.islower():
            ids = np.array([token.id for token in self.model.tokenize(word)], "<u4").tobytes()
        elif stem and stem != word and self._normalized(stem)[-1:].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word, for tokenizers that never join characters across blanks."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known = WordIds(self.tokenizer)

    def encode(self, text: str) -> np.ndarray:
        if _ODD_BLANKS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        return np.frombuffer(b"".join(map(self.known.__getitem__, text.split())), "<u4")


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode ``docs`` into token files in ``folder``; ``(file, tokens, before)`` per file.

    Documents follow one another in ascending order of ids, null first, and ``before`` counts
    the ids in earlier files.  Each document ends with ``end_id``; null text counts as empty.
    Repeated rows are written each time; an empty table gives no files.  The tokenizer must
    drop blanks and never join characters across them.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "id")
        .sortWithinPartitions("id")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in slices(batches):
            if writer is None:
                words = encoder(tokenizer_path)
                bits = max(1, (words.tokenizer.get_vocab_size() - 1).bit_length())
                writer = Writer(folder, bits)
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                writer.add(doc_id, np.append(words.encode(text), np.uint32(end_id)))
        if writer is not None:
            tokens = writer.close(batch["id"].type)
            first = pa.array(writer.doc_ids[:1], batch["id"].type)
            last = pa.array(writer.doc_ids[-1:], batch["id"].type)
            yield pa.RecordBatch.from_arrays(
                [pa.array([writer.uri]), pa.array([tokens], pa.int64()), first, last],
                names=["file", "tokens", "first", "last"],
            )

    written = checkpointed(rows.mapInArrow(run, f"file string, tokens long, first {kind}, last {kind}"))
    # one row per file, so one task can number them
    order = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first())
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return written.select("file", "tokens", F.coalesce(before, F.lit(0)).alias("before"))


def read_token_files(written: DataFrame, id_type: str = "long") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` per document of the files that were written.

    ``start`` counts the ids of all documents before it; the checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist(), strict=True):
                reader = Reader(uri)
                checks = [
                    zlib.crc32(reader.document(n).astype("<u4").tobytes()) for n in range(len(reader.doc_ids))
                ]
                starts = reader.starts
                yield pa.RecordBatch.from_arrays(
                    [
                        reader.doc_ids,
                        pa.array(starts[:-1] + before),
                        pa.array(np.diff(starts)),
                        pa.array(checks, pa.int64()),
                    ],
                    names=["id", "start", "n_tokens", "ids_crc32"],
                )

    spread = written.repartition(shuffle_partitions(written.sparkSession), "file")
    return spread.mapInArrow(run, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
