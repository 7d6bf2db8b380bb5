"""Web archives with a shared Zstandard dictionary.

A file starts with a skippable frame that holds the dictionary, built from a sample of
the pages.  Every record is a frame of its own, so one record can be read without the
others.  A page whose payload is stored already is written as a revisit that names it.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import files
from starmart.llm.common import slices, small_side
from starmart.session import checkpointed, shuffle_partitions

#: marks the frame that holds the dictionary
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES = 64 * 1024
#: pages, about, and bytes of each that the dictionary is built from
SAMPLE_PAGES = 1_000
SAMPLE_BYTES = 8 * 1024
#: shorter payloads are always stored
REVISIT_BYTES = 100
#: bytes after which a task starts another file
FILE_BYTES = 512 * 1024 * 1024
LEVEL = 3


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on the samples; few or tiny samples are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def record(kind: str, page: str, url: str, digest: str, size: int, payload: bytes, refers_to: str | None) -> bytes:
    """One archive record; a revisit keeps the response's headers and leaves the payload out."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block += payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(file) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Record headers, response headers and payload of each record of an archive."""
    start = file.read(8)
    if start[:4] == DICTIONARY_MAGIC:
        words = zstandard.ZstdCompressionDict(file.read(int.from_bytes(start[4:], "little")))
        unpacker = zstandard.ZstdDecompressor(dict_data=words)
    else:
        file.seek(0)
        unpacker = zstandard.ZstdDecompressor()
    with unpacker.stream_reader(file, read_across_frames=True, closefd=False) as raw:
        stream = io.BufferedReader(raw, 1 << 20)
        while stream.peek(1):
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            stream.read(4)
            block.readline()
            yield head, _headers(block), block.read()


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Archive every page into files in ``folder``; ``(file, records)`` per file.

    Payloads are UTF-8; null payloads and URLs count as empty.  Of pages with equal payloads
    of ``REVISIT_BYTES`` or more, the one with the smallest id is a response and the others
    revisit it; pages without an id, and repeated rows of the response, are responses too.
    An empty table gives no files.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.coalesce(url_col, F.lit("")).alias("url"),
        F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8").alias("payload"),
    )
    share = SAMPLE_PAGES / max(rows.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64("id", "payload"), 11) / float(2**53)
    sample = rows.where(draw < share).select(F.substring("payload", 1, SAMPLE_BYTES).alias("start")).limit(2 * SAMPLE_PAGES)
    words = build_dictionary([bytes(row.start) for row in sample.collect() if row.start])
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = small_side(
        rows.where((F.col("size") >= REVISIT_BYTES) & F.col("id").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    rows = rows.join(firsts, "digest", "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        "payload",
        "size",
        "digest",
        F.when(F.col("id") != F.col("first"), F.col("first").cast("string")).alias("refers_to"),
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(words)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared if words else None)
        uri, out, count = "", None, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([count])], names=["file", "records"])

        for batch in slices(batches):
            for row in batch.to_pylist():
                if out is not None and out.tell() > FILE_BYTES:
                    yield done()
                    out = None
                if out is None:
                    (uri, out), count = files.create(folder, ".warc.zst"), 0
                    if words:
                        out.write(DICTIONARY_MAGIC + len(words).to_bytes(4, "little") + words)
                target = row["refers_to"]
                data = record(
                    "response" if target is None else "revisit",
                    "" if row["id"] is None else quote(row["id"], safe=""),
                    row["url"],
                    row["digest"],
                    row["size"],
                    row["payload"] if target is None else b"",
                    None if target is None else quote(target, safe=""),
                )
                out.write(packer.compress(data))
                count += 1
        if out is not None:
            yield done()

    return checkpointed(rows.mapInArrow(run, "file string, records long"))


def _page(urn: str | None) -> str | None:
    name = urn.removeprefix("<urn:page:").removesuffix(">") if urn else ""
    return unquote(name) or None


def read_archives(written: DataFrame, id_type: str = "long") -> DataFrame:
    """The records of the archives: ``(id, url, payload_bytes, payload_digest, record_type, refers_to)``.

    Size and digest of a response are taken from its stored payload; those of a revisit
    from its headers, which describe the full payload.
    """
    names = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])

    def rows(uri: str) -> Iterator[dict]:
        with files.open_file(uri) as file:
            for head, response, payload in read_records(file):
                stored = head["warc-type"] == "response"
                yield {
                    "id": _page(head["warc-record-id"]),
                    "url": unquote(head["warc-target-uri"]),
                    "payload_bytes": len(payload) if stored else int(response["content-length"]),
                    "payload_digest": hashlib.sha256(payload).hexdigest()
                    if stored
                    else head["warc-payload-digest"].removeprefix("sha256:"),
                    "record_type": head["warc-type"],
                    "refers_to": _page(head.get("warc-refers-to")),
                }

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for uri in batch["file"].to_pylist():
                for row in rows(uri):
                    held.append(row)
                    if len(held) == 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    spread = written.repartition(shuffle_partitions(written.sparkSession), "file")
    found = spread.mapInArrow(run, ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema))
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("id", "refers_to")})
