"""Text readers on the odd values delivered feeds contain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import int_or_null, mdy_date, mdy_or_fallback, mdy_timestamp


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates(spark):
    values = ["1/2/2015", "01/02/2015 12:00:00 AM", "02/29/2016", "02/30/2015", "01/02/1015", "", " ", None, "2015-01-02", "1/2/15"]
    assert _one(spark, mdy_date, values) == [
        dt.date(2015, 1, 2), dt.date(2015, 1, 2), dt.date(2016, 2, 29), None, dt.date(1015, 1, 2),
        None, None, None, None, None,
    ]


def test_fallback_only_for_missing(spark):
    df = spark.createDataFrame(
        [(None, "01/02/2015"), (" ", "01/02/2015"), ("02/30/2015", "01/02/2015"), ("03/04/2015", None)],
        "a string, b string",
    )
    got = [r[0] for r in df.select(mdy_or_fallback("a", "b")).collect()]
    assert got == [dt.date(2015, 1, 2), dt.date(2015, 1, 2), None, dt.date(2015, 3, 4)]


def test_ages(spark):
    values = ["17", "07", " 5 ", "3-4", "-2", "1.5", "", " ", None, "N/A", "99999999999"]
    assert _one(spark, int_or_null, values) == [17, 7, 5, None, -2, None, None, None, None, None, None]


def test_report_timestamps(spark):
    values = [
        "01/02/2015", "1/2/2015 12:00:00 AM", "01/02/2015 01:30:05 PM", "01/02/2015 12:30:00 PM",
        "01/02/2015 13:00:00 PM", "01/02/2015 00:10:00 AM", "02/30/2015", " 01/02/2015 ", "01/02/2015 1:00 PM",
    ]
    assert _one(spark, mdy_timestamp, values) == [
        dt.datetime(2015, 1, 2), dt.datetime(2015, 1, 2), dt.datetime(2015, 1, 2, 13, 30, 5),
        dt.datetime(2015, 1, 2, 12, 30), None, None, None, dt.datetime(2015, 1, 2), None,
    ]
