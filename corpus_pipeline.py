"""From raw documents to token ids: filter, de-duplicate, redact, mix and encode.

``STAGES`` lists the stages in order.  Each takes the session, the documents that the
stage before it kept, and the folder of source tables; all but the last return documents
with the same columns, further ones of any name included.  A null text counts as empty, an
empty table stays empty, and repeated rows are documents of their own until the
near-duplicate stage.  Vocabulary files are in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, mixing, quality, secrets, simhash
from starmart.llm.common import new_folder, remove_folder
from starmart.llm.jobs import tokenizer_file
from starmart.session import checkpointed


def _with_row(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator needs, and ``whole_row`` with all, so that none is replaced."""
    return docs.select(F.struct("*").alias("whole_row"), *needed)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality.ledger(_with_row(docs, "text")).where(quality.passes("v1")).select("whole_row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near copies: of each SimHash group one row stays, that with the smallest id.

    Rows are told apart by a key of their own, so repeated rows and copies without an id
    are dropped as well; a row without an id stays only if no row of its group has one.
    """
    key = "row_" + "_" * max(map(len, docs.columns))  # longer than any column's name
    rows = checkpointed(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = simhash.near_duplicate_groups(rows.select(key, "text"), shingle_words=4, max_bits=4, id_col=key)
    named = groups.withColumnRenamed("id", key).join(rows.select(key, "doc_id"), key)
    first = named.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", key)).alias("first"))
    return rows.join(first.select(f"first.{key}"), key, "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark, and ``n_chars``, if there is one, by the new length."""
    rows = secrets.find_secrets(_with_row(docs, "text")).withColumn("text", secrets.redacted())
    length = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("whole_row.n_chars")) if "n_chars" in docs.columns else None
    changed = {"text": F.col("text"), "n_chars": length}
    return rows.select(
        [changed.get(c, F.col(f"whole_row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that each source has its share of the words."""
    rows = mixing.mix_sources(_with_row(docs, "doc_id", "source", "text")).where("epochs > 0")
    return rows.select("whole_row", F.explode(F.sequence(F.lit(1), "epochs"))).select("whole_row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    rows = bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return rows.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("exact"),
    )


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of the folder; each one's result is stored for the next."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(folder), folder
    return docs
