"""Trends, near repeats and stored histories against plain versions of what they compute."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import norm_rows
from starmart.plans import incidents, trends
from starmart.plans.feeds import LA_FEED, NYC_FEED
from starmart.plans.load import new_database
from starmart.sources.delimited import classify
from starmart.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/feed_lines.parquet").repartition(4).cache()


@pytest.fixture(scope="module")
def codes(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/descent_codes.parquet")


def _staged(lines):
    return [classify(lines, feed).where("reason IS NULL") for feed in (LA_FEED, NYC_FEED)]


def test_decade_trends_are_least_squares_slopes(spark):
    rng = random.Random(4)
    rows = [("A", dt.date(rng.randrange(2008, 2022), 5, 1), rng.choice(["x", "y", "", None])) for _ in range(300)]
    rows += [("B", dt.date(2010, 1, 1), "x"), ("B", None, "x")]
    fact = spark.createDataFrame(rows, "crime_location string, rpt_date_of_crime date, crime_desc string")
    counts = Counter((city, value, day.year) for city, day, value in rows if day and 2010 <= day.year <= 2019)
    expected = {}
    for city, value in {key[:2] for key in counts}:
        yearly = [counts[city, value, year] for year in range(2010, 2020)]
        slope = sum((x - 4.5) * y for x, y in enumerate(yearly)) / 82.5
        expected[city, value] = (sum(yearly), slope, slope / (sum(yearly) / 10))
    found = trends.decade_trends(fact, attributes=["crime_desc"]).collect()
    assert {(r.crime_location, r.value): tuple(r)[3:] for r in found} == {
        key: (total, pytest.approx(slope), pytest.approx(share)) for key, (total, slope, share) in expected.items()
    }


def _km(a, b):
    (p, x), (q, y) = (tuple(map(math.radians, point)) for point in (a, b))
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, half)))


def test_near_repeats_equal_a_comparison_of_all_pairs(spark):
    rng, rows = random.Random(5), []
    for lat, lon in ((34.0, -118.2), (0.0, 180.0), (-71.3, 12.0), (89.99, 5.0)):
        for _ in range(60):
            wide = 180 if lat > 89 else 0.006  # all longitudes meet at the pole
            place = lat + rng.uniform(-0.004, 0.004), (lon + rng.uniform(-wide, wide) + 180) % 360 - 180
            day = dt.date(2015, 1, 1) + dt.timedelta(days=rng.randrange(90))
            rows.append(("LAX", rng.choice("pq"), str(rng.randrange(150)), day, *place))
    rows += [*rows[:20], ("LAX", "p", "9", None, 34.0, -118.2), ("NYC", "p", "1", dt.date(2015, 1, 5), 34.0, -118.2)]
    near, numbers = defaultdict(set), defaultdict(set)
    whole = [row for row in rows if row[3]]
    for a in whole:
        numbers[a[:2]].add(a[2])
        for b in whole:
            if a[:2] == b[:2] and a[2] != b[2] and abs((a[3] - b[3]).days) <= 14 and _km(a[4:], b[4:]) <= 0.2 + 1e-9:
                near[a[:2]].add(a[2])
    found = trends.near_repeats(spark.createDataFrame(rows, NEAR_LAYOUT).repartition(3))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == {k: (len(v), len(near[k])) for k, v in numbers.items()}
    assert any(near.values())


NEAR_LAYOUT = "crime_location string, crime_desc string, incident_no string, day date, latitude double, longitude double"


def test_near_repeats_of_odd_rows(spark):
    day, here = dt.date(2015, 1, 1), (34.0, -118.2)
    rows = [("LAX", "crowd", str(number), day, *here) for number in range(9)]
    # repeated lines, and one incident at two points, have no other incident near
    rows += [("LAX", "alone", "1", day, *here)] * 3 + [("LAX", "alone", "1", day, 34.0001, -118.2)]
    rows += [("LAX", "", "", day, 0.0, 10.0), ("LAX", "", "1", day, -0.0, 10.0)]
    # left out, as a value is missing
    rows += [("LAX", None, "1", day, *here), ("LAX", "alone", None, day, *here), ("LAX", "alone", "2", day, None, -118.2)]
    found = trends.near_repeats(spark.createDataFrame(rows, NEAR_LAYOUT)).collect()
    assert sorted(map(tuple, found)) == [("LAX", "", 2, 2), ("LAX", "alone", 1, 0), ("LAX", "crowd", 9, 9)]
    assert trends.near_repeats(spark.createDataFrame([], NEAR_LAYOUT)).collect() == []


def test_near_repeats_read_and_shuffle_the_rows_once(spark, scratch):
    rows = [("LAX", "p", str(number), dt.date(2015, 1, 1), 34.0, -118.2) for number in range(9)]
    spark.createDataFrame(rows, NEAR_LAYOUT).write.parquet(f"{scratch}/rows")
    found = trends.near_repeats(spark.read.parquet(f"{scratch}/rows"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1, plan
    # by cell, by incident and by description
    assert len(re.findall(r"- Exchange ", plan)) == 3, plan


def test_crime_types_have_common_names(spark):
    texts = ["VEHICLE STOLEN", "theft,grand of car", "THEFT,PETTY FROM STORE", "SEXUAL ASSAULT, FORCED", "TRESPASS", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = [r[0] for r in rows.select(trends.crime_type(F.col("text"))).collect()]
    assert found == ["vehicle theft", "vehicle theft", "theft", "sexual offense", "other", None]


def test_totals_follow_every_delivery(spark, lines, codes, monkeypatch):
    name = new_database(spark)
    late = lines.where(F.col("received_at") >= "2016-01-01")
    for delivery in (late, lines, lines):
        totals = incidents.refresh_totals(spark, *_staged(delivery), codes, name)
        fresh = incidents.daily_totals(read_table(spark, name, "f_current_incidents"))
        assert norm_rows(totals.collect()) == norm_rows(fresh.collect())
    # totals that missed a merge are counted anew
    other = new_database(spark)
    incidents.refresh_totals(spark, *_staged(late), codes, other)
    incidents.merge_incidents(spark, *_staged(lines), codes, other)
    again = incidents.refresh_totals(spark, *_staged(late), codes, other)
    assert norm_rows(again.collect()) == norm_rows(totals.collect())


def _plain_versions(lines, codes):
    """Versions from rows that are collected, sorted and compared one after the other."""
    west, east = _staged(lines)
    held = defaultdict(dict)
    for city, rows, number in (("LAX", west, "dr_no"), ("NYC", east, "cmplnt_num")):
        for row in rows.drop("reason", "line").collect():
            fields = row.asDict()
            place = fields.pop("file_name"), fields.pop("line_no")
            arrived = fields.pop("received_at")
            if fields[number] is not None:
                own = held[city, str(fields[number])]
                own[arrived] = max(own.get(arrived, ((), None)), (place, fields), key=lambda item: item[0])
    found = Counter()
    for key, own in held.items():
        opened = []
        before = None
        for arrived, (_, fields) in sorted(own.items()):
            changed = [] if before is None else [name for name in fields if fields[name] != before[name]]
            if before is None or changed:
                opened.append((arrived, tuple(changed)))
            before = fields
        for at, (arrived, changed) in enumerate(opened):
            until = opened[at + 1][0] if at + 1 < len(opened) else None
            found[(*key, at + 1, arrived, until, changed)] += 1
    return found


def test_versions_do_not_depend_on_the_order_of_deliveries(spark, lines, codes):
    # the same incidents delivered again, some with another status and victim age
    later = lines.where(F.col("file_name").startswith("landing/la/") & (F.col("line_no") % 2 == 0)).select(
        F.concat("file_name", F.lit(".again")).alias("file_name"),
        "line_no",
        F.regexp_replace("line", "Invest Cont|STREET", "changed").alias("line"),
        (F.col("received_at").cast("timestamp") + F.expr("INTERVAL 40 DAYS")).cast("timestamp_ntz").alias("received_at"),
    )
    name, whole = new_database(spark), lines.unionByName(later)
    for delivery in (later, lines, later):
        versions = incidents.merge_versions(spark, *_staged(delivery), codes, name)
    found = versions.select("crime_location", "incident_no", "version", "valid_from", "valid_to", "changed").collect()
    assert Counter((*tuple(r)[:5], tuple(r.changed)) for r in found) == _plain_versions(whole, codes)
    assert max(r.version for r in found) > 1
