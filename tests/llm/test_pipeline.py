"""The stages of the corpus pipeline over the small documents table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # access keys made up for the test, in long texts that the rules before keep
    number = F.lpad(F.col("doc_id").cast("string"), 12, "0")
    planted = F.when(F.col("doc_id") % 50 == 0, F.concat(F.col("text"), F.lit(" AKIAQQQQ"), number)).otherwise(F.col("text"))
    docs = docs.withColumn("text", planted)
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], sf001).cache())
        assert kept[-1].schema.simpleString() == docs.schema.simpleString()
    counts = [rows.count() for rows in kept]
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert kept[2].where(F.col("text").rlike("AKIA[A-Z0-9]{12}")).count() > 0
    assert kept[3].where(F.col("text").rlike("AKIA[A-Z0-9]{12}")).count() == 0
    copies = kept[4].groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert 1 < copies <= 3


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(5, one), (5, one), (3, one), (None, one), (None, two), (None, two), (7, three), (7, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(one, 3), (two, None), (three, 7)]


def test_stages_keep_odd_rows_and_further_columns(spark):
    # names that the operators use for their own results
    names = ["n_words", "failures", "spans", "epoch", "epochs", "size", "key", "_doc", "component", "id"]
    good = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(i, text, source, *["own"] * len(names)) for i, (text, source) in enumerate(zip([*good, "", None], ["s", None, "s", "t", None], strict=True))]
    layout = ", ".join(["doc_id long", "text string", "source string", *[f"{name} string" for name in names]])
    docs = spark.createDataFrame(rows, layout)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns, name
        kept = found.collect()
        assert kept and all(row[column] == "own" for row in kept for column in names), name
        assert {row.text for row in kept} >= set(good), name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_the_pipeline_gives_exact_ids(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.count() > 0
    assert rows.where("NOT exact OR octet_length(ids) != 4 * n_tokens").count() == 0
