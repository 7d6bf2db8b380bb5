"""File readers: delivered lines written as files read back the same rows."""

from __future__ import annotations

import os
from collections import defaultdict

from helpers import norm_rows
from starmart.plans.feeds import LA_FEED, ZIP_FEED
from starmart.plans.schemas import LA_COLUMNS, ZIP_COLUMNS
from starmart.sources.delimited import classify
from starmart.sources.files import csv_load, csv_sample, delimited_load


def _write_clean_files(spark, source_dir, fmt, folder):
    lines = spark.read.parquet(f"{source_dir}/feed_lines.parquet")
    rows = lines.where(lines.file_name.startswith(fmt.prefix)).collect()
    parsed = classify(lines, fmt).collect()
    bad = {r.file_name for r in parsed if r.reason is not None}
    by_file = defaultdict(list)
    for r in rows:
        if r.file_name not in bad:
            by_file[r.file_name].append((r.line_no, r.line))
    for i, (name, items) in enumerate(sorted(by_file.items())):
        with open(os.path.join(folder, f"part{i:04d}.txt"), "w", encoding="utf-8") as out:
            out.write("\n".join(text for _, text in sorted(items)) + "\n")
    good = [r for r in parsed if r.reason is None and r.file_name in by_file]
    return good


def test_comma_files_round_trip(spark, sf001, scratch):
    good = _write_clean_files(spark, sf001, LA_FEED, scratch)
    names = [n for n, _ in LA_COLUMNS]
    got = csv_load(spark, scratch, LA_COLUMNS).collect()
    assert norm_rows(got) == norm_rows([tuple(r[n] for n in names) for r in good])


def test_semicolon_files_round_trip(spark, sf001, scratch):
    good = _write_clean_files(spark, sf001, ZIP_FEED, scratch)
    names = [n for n, _ in ZIP_COLUMNS]
    got = delimited_load(spark, scratch, ZIP_COLUMNS).collect()
    assert norm_rows(got) == norm_rows([tuple(r[n] for n in names) for r in good])


def test_sample_uses_header_names(spark, scratch):
    # made-up file for the test
    path = os.path.join(scratch, "sample.csv")
    with open(path, "w") as out:
        out.write('NUM,WORD,WHEN\n1,"a,b",2020-01-01\n2,c,2020-01-02\n')
    df = csv_sample(spark, path, n=1)
    assert df.columns == ["NUM", "WORD", "WHEN"]
    assert dict(df.dtypes)["NUM"] == "int"
    assert df.count() == 1
