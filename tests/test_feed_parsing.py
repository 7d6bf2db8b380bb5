"""Feed-line parsing checked against a plain-Python parser.

Every data line must be either staged or set aside with a reason, never
both, and staged fields must equal what Python's ``csv`` module reads.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest

from starmart.plans.feeds import FEEDS, LA_FEED, NYC_FEED, ZIP_FEED
from starmart.sources.delimited import classify

WHOLE = re.compile(r"^[+-]?[0-9]+$")


def expected(line: str, fmt):
    """Reason and field values for one line, computed without Spark."""
    if line == "":
        return "empty", None
    if fmt.quoted and line.count('"') % 2 == 1:
        return "quote", None
    if fmt.quoted:
        fields = next(csv.reader([line], delimiter=fmt.separator, quotechar='"', doublequote=True))
    else:
        fields = line.split(fmt.separator)
    if len(fields) != len(fmt.columns):
        return "fields", None
    values = []
    for text, (_, typ) in zip(fields, fmt.columns):
        v = text if text != "" else None
        if v is not None and typ != "string":
            digits = 18 if typ.startswith("decimal") else None
            ok = bool(WHOLE.match(v))
            if ok and digits is not None:
                ok = len(v.lstrip("+-")) <= digits
            if ok and typ == "int":
                ok = -(2**31) <= int(v) < 2**31
            if not ok:
                return "type", None
            v = int(v)
        values.append(v)
    return None, values


def normalise(row, fmt):
    out = []
    for name, typ in fmt.columns:
        v = row[name]
        out.append(int(v) if v is not None and typ != "string" else v)
    return out


@pytest.mark.parametrize("fmt", FEEDS, ids=lambda f: f.feed)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_line_staged_or_set_aside(spark, fmt, folder, request):
    source_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{source_dir}/feed_lines.parquet")
    got = {(r.file_name, r.line_no): r for r in classify(lines, fmt).collect()}
    data = [
        r
        for r in lines.where(lines.file_name.startswith(fmt.prefix)).collect()
        if r.line_no > 1
    ]
    assert len(got) == len(data)
    for r in data:
        reason, values = expected(r.line, fmt)
        row = got[(r.file_name, r.line_no)]
        assert row.reason == reason, (r.line, row.reason, reason)
        if reason is None:
            assert normalise(row, fmt) == values, r.line


def test_odd_lines(spark):
    # made-up lines for the test, one per rule
    good = ",".join(["1"] * 7 + ["2"] + ["x"] * 20)
    lines = [
        ("landing/la/2020-01-01/a.csv", 1, "HEADER,ANYTHING"),
        ("landing/la/2020-01-01/a.csv", 2, good),
        ("landing/la/2020-01-01/a.csv", 3, ""),
        ("landing/la/2020-01-01/a.csv", 4, good.replace("x", '"x', 1)),
        ("landing/la/2020-01-01/a.csv", 5, good + ",extra"),
        ("landing/la/2020-01-01/a.csv", 6, good.replace(",2,", ",N/A,", 1)),
        ("landing/la/2020-01-01/a.csv", 7, good.replace("x", '"a,""b"""', 1)),
        ("landing/la/2020-01-01/a.csv", 8, good[:-1] + "x\\"),
        ("landing/la/2020-01-01/a.csv", 9, good.replace(",2,", ",,", 1)),
    ]
    df = spark.createDataFrame(
        [(f, n, t, dt.datetime(2020, 1, 1)) for f, n, t in lines],
        "file_name string, line_no bigint, line string, received_at timestamp_ntz",
    )
    rows = {r.line_no: r for r in classify(df, LA_FEED).collect()}
    assert 1 not in rows
    assert rows[2].reason is None and rows[2].part_1_2 == 2
    assert rows[3].reason == "empty"
    assert rows[4].reason == "quote"
    assert rows[5].reason == "fields"
    assert rows[6].reason == "type"
    assert rows[7].reason is None and rows[7].crm_cd == 'a,"b"'
    assert rows[8].reason is None and rows[8].lon == "x\\"
    assert rows[9].reason is None and rows[9].part_1_2 is None


def test_zip_lines_keep_quotes_and_zeros(spark):
    # made-up ZIP lines for the test
    df = spark.createDataFrame(
        [
            ("landing/zip/2020-01-01/z.txt", 1, "ZIP;CITY"),
            ("landing/zip/2020-01-01/z.txt", 2, '00501;"Holts";NY;40.8;-73.0;-5;1;40.8,-73.0'),
            ("landing/zip/2020-01-01/z.txt", 3, "00502;X;NY;1;2;minus;1;g"),
            ("landing/zip/2020-01-01/z.txt", 4, "00503;X;NY;1;2;-5;1"),
        ],
        "file_name string, line_no bigint, line string",
    )
    rows = {r.line_no: r for r in classify(df, ZIP_FEED).collect()}
    assert rows[2].reason is None and rows[2].zip == "00501" and rows[2].city == '"Holts"'
    assert rows[3].reason == "type"
    assert rows[4].reason == "fields"


def test_nyc_number_limits(spark):
    # made-up complaint lines for the test: an 18-digit number passes, 19 digits do not
    base = ["1"] * 35
    ok = list(base)
    ok[0] = "9" * 18
    too_long = list(base)
    too_long[0] = "9" * 19
    big_int = list(base)
    big_int[5] = "2147483648"
    df = spark.createDataFrame(
        [
            ("landing/nyc/d/n.csv", 2, ",".join(ok)),
            ("landing/nyc/d/n.csv", 3, ",".join(too_long)),
            ("landing/nyc/d/n.csv", 4, ",".join(big_int)),
        ],
        "file_name string, line_no bigint, line string",
    )
    rows = {r.line_no: r for r in classify(df, NYC_FEED).collect()}
    assert rows[2].reason is None
    assert rows[3].reason == "type"
    assert rows[4].reason == "type"
