"""One function per job: it reads its table from a folder and returns the whole result.

``source`` is the folder of tables, ``documents``, ``pages`` and ``embeddings`` as Parquet.
Vocabulary files come from ``tokenizers``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, filters, language, mixing, packed, pages, quality, secrets, simhash, substring, topk, warc
from starmart.llm.common import new_folder

#: id that ends each document in token files
END_ID = 2


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return f"{tokenizers or os.environ['TOKENIZER_DIR']}/{name}"


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the three basic kinds' spans, and all spans."""
    rows = secrets.find_secrets(_table(spark, source, "documents").select("doc_id", "text"))
    basic = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return rows.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.span_list(basic).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is a near copy of."""
    groups = simhash.near_duplicate_groups(_table(spark, source, "documents"), shingle_words=4, max_bits=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Every document's language, by a model fitted on the two thirds that are not held out."""
    docs = _table(spark, source, "documents")
    third = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    held_out = (third == 1).alias("held_out")
    model = language.fit(docs.where(third != 1))
    return language.identify_languages(docs.select("doc_id", "text", held_out), model).drop("text")


def token_files(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    path = tokenizer_file("word_bpe_49k.json", tokenizers)
    docs = _table(spark, source, "documents")
    written = packed.write_token_files(docs, path, new_folder(spark, "tokens"), END_ID)
    return packed.read_token_files(written).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(_table(spark, source, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken")
    )


def byte_bpe(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    rows = bpe.encode_texts(_table(spark, source, "documents").select("doc_id", "text"), path)
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether the current policy keeps it."""
    rows = quality.ledger(_table(spark, source, "documents").select("doc_id", "text"))
    base_failed = ~quality.passes("base")
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality.passes("v1")).alias("kept"),
        "n_lines",
        "failures",
        "n_dup_line_words",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Every document's words, those in passages that start earlier, and a digest of the rest."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    rows = substring.remove_repeated_windows(docs)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, source: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best inner products of every 50th vector with all others, in 256ths."""
    finite = ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    rows = _table(spark, source, "embeddings").where(F.col("embedding").isNotNull() & finite)
    vectors = rows.select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )
    found = topk.top_k(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def web_archives(spark: SparkSession, source: str) -> DataFrame:
    """Archive every page and read back each record's size, digest, type and reference."""
    written = warc.write_archives(_table(spark, source, "pages"), new_folder(spark, "archives"))
    return warc.read_archives(written).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Every page's main text, without what surrounds the article."""
    rows = pages.main_texts(_table(spark, source, "pages").select("page_id", "url", "html"))
    return rows.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """What each of five text filters removes per source, in every order of the filters."""
    docs, labels = _table(spark, source, "documents"), _table(spark, source, "labels")
    return filters.filter_interactions(docs.select("doc_id", "source", "text"), labels)
