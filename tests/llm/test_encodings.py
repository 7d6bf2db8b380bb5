"""Token ids, archives, nearest vectors and languages against exact references."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import zlib
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from starmart.llm import bpe, jobs, language, packed, topk, warc


@pytest.fixture(scope="module")
def exact():
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@given(st.lists(st.text(max_size=60) | st.text("ab th", max_size=400), max_size=8))
@settings(max_examples=150, deadline=None)
def test_byte_bpe_equals_the_exact_encoder(exact, found):
    encoder = bpe.load(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = encoder.encode(found)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [exact.encode_ordinary(x) for x in found]
    assert [encoder.decode(x).decode() for x in ids] == found


@pytest.mark.parametrize("bits", [1, 5, 8, 16, 17, 31, 32])
def test_packing_is_exact(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1_001).astype(np.uint32)
    data = packed.pack(ids, bits)
    assert len(data) == -(-1_001 * bits // 8)
    assert (packed.unpack(data, bits, 1_001) == ids).all()


@pytest.mark.parametrize("text", ["a\x1fb c", "<|endoftext|> x", "I'll İstanbul ΣΑΣ é́ x̌", "a\u0085b"])
def test_words_are_encoded_as_in_their_text(text):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    exact = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packed.encoder(path).encode(text).tolist() == exact


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 9)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-9, 10, 6).tolist()) for i in range(600)]
    rows += [(700, [0] * 6), (701, None), (702, [1, None, 1, 1, 1, 1]), (None, [1] * 6), (704, [1, 2]), (705, [])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = topk.top_k(table, table.where("id % 20 = 0"), 5)
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in found.collect()}
    whole = {i: v for i, v in rows if i is not None and v and None not in v}
    want = {}
    for query in (i for i in whole if i % 20 == 0):
        scores = [
            (-sum(a * b for a, b in zip(v, whole[query], strict=True)), i)
            for i, v in whole.items()
            if i != query and len(v) == len(whole[query])
        ]
        want |= {(query, n + 1): (i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])}
    assert got == want


def test_rows_of_equal_id_count_once_in_top_k(spark):
    rng = np.random.default_rng(4)
    schema = "id long, vector array<long>"
    table = spark.createDataFrame([(i, rng.integers(-9, 10, 6).tolist()) for i in range(200)], schema)
    twice = table.unionAll(table)
    once = topk.top_k(table, table.where("id % 20 = 0"), 5).collect()
    assert sorted(topk.top_k(twice, twice.where("id % 20 = 0"), 5).collect()) == sorted(once)
    vectors = spark.createDataFrame([(1, [1, 0]), (2, [5, 0]), (2, [4, 0]), (3, [3, 0])], schema)
    queries = spark.createDataFrame([(9, [1, 0]), (9, [0, 1])], schema)
    assert sorted(topk.top_k(vectors, queries, 2).collect()) == [(9, 1, 2, 5), (9, 2, 3, 3)]


def test_archives_give_back_every_page(spark):
    rng = random.Random(5)
    long = ["".join(rng.choices("<div>é</p> abc", k=400)) for _ in range(30)]
    rows = [(i, f"http://site/{i}?q=ä b\n", long[i % 30] if i % 3 else "tiny") for i in range(200)]
    rows += [(900, None, None), (901, "u", ""), (None, "u", long[1]), (902, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    folder = tempfile.mkdtemp(prefix="starmart-test-")
    written = warc.write_archives(pages, folder)
    found = {(r.id, r.url): r for r in warc.read_archives(written).collect()}
    assert len(found) == len(rows) == written.agg(F.sum("records")).first()[0]
    first: dict[str, int] = {}
    for page, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(html or "", page)
    for page, url, html in rows:
        data = (html or "").encode()
        row = found[page, url or ""]
        revisit = page is not None and len(data) >= 100 and first[html] != page
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (first[html] if revisit else None)
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder)).count() == 0


def test_held_out_languages_are_recognised(spark, sf001):
    rows = jobs.languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    judged = rows.where("held_out AND lang IS NOT NULL AND lang_pred != 'und'")
    right, count = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 200 and right > 0.97


def test_languages_of_odd_texts(spark):
    labelled = spark.createDataFrame(
        [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("x", None)], "text string, lang string"
    )
    model = language.fit(labelled)
    rows = [("the cats",), ("les chats et",), ("12 %",), ("",), (None,)]
    found = language.identify_languages(spark.createDataFrame(rows, "text string"), model).collect()
    assert [r.lang_pred for r in found] == ["en", "fr", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    none = language.fit(labelled.limit(0))
    assert language.identify_languages(labelled, none).first().lang_pred == "und"


@pytest.mark.parametrize(
    "job",
    ["secret_scan", "near_duplicates", "languages", "token_files", "source_mix", "byte_bpe", "quality_ledger"]
    + ["repeated_passages", "similar_vectors", "web_archives"],
)
def test_jobs_run_on_odd_tables(spark, odd, job):
    assert os.environ["TOKENIZER_DIR"]
    assert getattr(jobs, job)(spark, odd).count() > 0


def test_capitals_that_become_a_letter_and_a_mark():
    # the dot of İ is a mark of its own in small letters and stays with the punctuation after it
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encoder, whole = packed.WordEncoder(path), Tokenizer.from_file(path)
    for text in ("BELEDİYESİ, bir", "İ.", "İİ!? İstanbul'Dİ;", "é, É. ǅ: ŉ) ß!"):
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text
