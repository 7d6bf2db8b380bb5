"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import norm_rows
from starmart.functions.geo import EARTH_RADIUS_KM
from starmart.operators.keys import surrogate_key
from starmart.operators.lookups import frequent_keys, lookup
from starmart.operators.nearest import nearest
from starmart.operators.quality import all_different, key_violations, profile_columns, repeated_groups
from starmart.operators.reports import partition_count, side_by_side
from starmart.operators.upsert import latest_per_key, upsert

TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "b", "é", "z", "ab", "40.7", "40.70"]))


def _sort_key(row):
    # ascending, NULLs last, text by code point
    return tuple((v is None, v if v is not None else "") for v in row)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=0, max_size=40, unique=True))
def test_surrogate_keys_follow_order_however_split(spark, rows):
    want = {row: i for i, row in enumerate(sorted(rows, key=_sort_key))}
    df = spark.createDataFrame(rows, "a string, b string")
    for parts in (1, 3, 7):
        got = surrogate_key(df.repartition(parts), ["a", "b"], partitions=5).collect()
        assert {(r.a, r.b): r.id for r in got} == want


def test_surrogate_keys_start_after_offset(spark):
    df = spark.createDataFrame([(x,) for x in "dcba"], "k string")
    got = sorted((r.id, r.k) for r in surrogate_key(df, ["k"], start=10).collect())
    assert got == [(10, "a"), (11, "b"), (12, "c"), (13, "d")]


def test_lookup_paths_agree(spark):
    # made-up facts and members: NULL keys, a key with two members, a missing key
    facts = spark.createDataFrame(
        [(1, "x", "p"), (2, None, "p"), (3, "y", None), (4, "z", "q"), (5, "x", "p")],
        "n int, k1 string, k2 string",
    )
    dim = spark.createDataFrame(
        [(10, "x", "p"), (11, "x", "p"), (12, "y", None), (13, "z", "q")],
        "id long, k1 string, k2 string",
    )
    on = [(F.col("k1"), "k1"), (F.col("k2"), "k2")]
    small = lookup(facts, dim, on, {"id": "member"})
    large = lookup(facts, dim, on, {"id": "member"}, max_broadcast_rows=0)
    rows_small = sorted(tuple(r) for r in small.collect())
    rows_large = sorted(tuple(r) for r in large.collect())
    assert rows_small == rows_large
    by_n = {}
    for n, _k1, _k2, member in rows_small:
        by_n.setdefault(n, []).append(member)
    assert sorted(by_n[1]) == [10, 11] and by_n[2] == [None] and by_n[3] == [None] and by_n[4] == [13]


def test_frequent_keys_are_spread_over_tasks(spark):
    # made-up facts: one key on 40% of the rows, another that no member has on 20%, NULLs on 20%
    key = F.when(F.col("n") % 5 < 2, "hot").when(F.col("n") % 5 == 2, "lost").when(F.col("n") % 5 == 3, F.col("n").cast("string"))
    facts = spark.range(20_000).toDF("n").withColumn("k", key)
    dim = spark.range(20_000).select("id", F.col("id").cast("string").alias("k"))
    dim = dim.unionByName(spark.createDataFrame([(-1, "hot"), (-2, "hot"), (-3, None)], "id long, k string"))
    on = [(F.col("k"), "k")]
    want = norm_rows(lookup(facts, dim, on, {"id": "member"}).collect())
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = lookup(facts, dim, on, {"id": "member"}, max_broadcast_rows=100)
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        rows = norm_rows(got.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert rows == want
    assert max(sizes) < 1.5 * sum(sizes) / 8
    assert len(frequent_keys(facts, ["k"])) == 2
    assert frequent_keys(facts.where("false"), ["k"]) == []


def test_lookup_by_keys_of_two_types(spark):
    facts = spark.range(100).select(F.lit(7).alias("k"))
    dim = spark.createDataFrame([(7, "seven"), (8, "eight")], "k long, name string")
    got = lookup(facts, dim, [(F.col("k"), "k")], {"name": "name"}, max_broadcast_rows=1)
    assert {(r.k, r.name) for r in got.collect()} == {(7, "seven")}


def test_unique_ids_are_checked_by_bitmaps(spark):
    # made-up ids: dense, negative, far apart, missing and repeated ones
    clean = spark.range(-40_000, 70_000).unionByName(spark.createDataFrame([(2**62,), (None,), (None,)], "id long"))
    repeated = clean.unionByName(spark.createDataFrame([(5,), (5,), (-32_768,)], "id long"))
    assert all_different(clean, "id") and not all_different(repeated, "id")
    assert all_different(clean.where("false"), "id")
    for rows, unique in ((clean, 0), (repeated, 5), (clean.where("false"), 0)):
        found = {r.rule: r.violations for r in key_violations(rows, "t").collect()}
        assert found == {"not_null": 0 if rows.isEmpty() else 2, "unique": unique}
    plan = key_violations(clean, "t")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" not in plan
    text = clean.select(F.col("id").cast("string").alias("id"))
    assert {r.rule: r.violations for r in key_violations(text, "t").collect()} == {"not_null": 2, "unique": 0}


def test_latest_row_wins_in_any_grouping(spark):
    rows = [(k, t, f"v{k}{t}") for k in range(5) for t in range(4)] + [(9, None, "old"), (9, 1, "new")]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "k int, t int, v string")
    once = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect())
    assert once == sorted([(k, 3, f"v{k}3") for k in range(5)] + [(9, 1, "new")])
    first = df.limit(7)
    second = df.exceptAll(first)
    merged = upsert(upsert(None, first, ["k"], ["t"]), second, ["k"], ["t"])
    again = upsert(merged, df, ["k"], ["t"])
    assert sorted(tuple(r) for r in merged.collect()) == once
    assert sorted(tuple(r) for r in again.collect()) == once


def test_repeated_groups_and_partition_count(spark):
    df = spark.createDataFrame(
        [("a", "1", "x"), ("a", "1", "y"), ("a", "1", "z"), ("b", None, "x"), ("b", None, "y"), ("c", "2", "x")],
        "p string, q string, r string",
    )
    got = sorted(tuple(r) for r in repeated_groups(df, ["p", "q"]).collect())
    assert got == [("a", "1", 3)] * 3 + [("b", None, 2)] * 2
    sized = sorted((r.p, r.r, r.cnt) for r in partition_count(df, ["p", "q"]).collect())
    assert sized[0] == ("a", "x", 3) and ("b", "y", 2) in sized and ("c", "x", 1) in sized


def test_side_by_side_fills_zero(spark):
    df = spark.createDataFrame([("2010", "LAX"), ("2010", "NYC"), ("2011", "LAX")], "year string, src string")
    got = sorted(tuple(r) for r in side_by_side(df, "year", "src", {"LAX": "lax", "NYC": "nyc"}).collect())
    assert got == [("2010", 1, 1), ("2011", 1, 0)]


def test_profile_counts(spark):
    df = spark.createDataFrame([("a", 1), (" ", 1), (None, 2), ("a", None)], "s string, n int")
    got = {r.column_nm: tuple(r)[2:] for r in profile_columns(df, "t").collect()}
    assert got == {"s": (4, 1, 1, 2), "n": (4, 1, 0, 2)}
    empty = spark.createDataFrame([], "s string")
    assert [tuple(r) for r in profile_columns(empty, "e").collect()] == [("e", "s", 0, 0, 0, 0)]


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_nearest_matches_brute_force(spark, broadcast_rows):
    rnd = random.Random(3)
    # made-up candidate places: a dense cluster, a sparse spread and exact twins
    cands = [(f"{i:05d}", f"C{i}", "ST", 34 + rnd.random() * 0.05, -118 + rnd.random() * 0.05) for i in range(60)]
    cands += [(f"{100 + i:05d}", f"S{i}", "ST", rnd.uniform(-60, 60), rnd.uniform(-170, 170)) for i in range(40)]
    cands += [("00999", "Twin", "AA", 10.0, 10.0), ("00998", "Twin", "AA", 10.0, 10.0)]
    points = [(f"p{i}", 34 + rnd.random() * 0.06, -118 + rnd.random() * 0.06) for i in range(40)]
    points += [("far", -80.0, 0.0), ("antipode", -34.0, 62.0), ("twin", 10.0, 10.0), ("pole", 90.0, 0.0)]
    pdf = spark.createDataFrame(points, "key string, lat double, lon double")
    cdf = spark.createDataFrame(cands, "zip string, city string, state string, lat double, lon double")
    found = nearest(pdf, ["key"], cdf, ["zip", "city", "state"], max_broadcast_rows=broadcast_rows)
    got = {r.key: (r.zip, r.distance_km) for r in found.collect()}
    assert len(got) == len(points)
    for key, la, lo in points:
        dists = [(_haversine(la, lo, c[3], c[4]), c[0], c[1], c[2]) for c in cands]
        best = min(d for d, *_ in dists)
        want = min((z, ci, s) for d, z, ci, s in dists if d <= best + 1e-9)
        assert got[key][0] == want[0], key
        assert abs(got[key][1] - best) < 1e-6, key


def test_two_stage_top_k_matches_sort(spark):
    from starmart.operators.reports import top_k_per_group

    rnd = random.Random(11)
    # made-up counts: one group holds most rows, with many tied totals
    rows = [("hot", f"p{i:04d}", rnd.randint(1, 30)) for i in range(2000)]
    rows += [("cold", f"q{i}", rnd.randint(1, 5)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, p string, n int")
    order = [F.col("n").desc(), F.col("p").asc()]
    got = top_k_per_group(df, ["g"], order, 10, buckets=16, bucket_by=["p"])
    got = sorted((r.g, r.rank, r.p, r.n) for r in got.collect())
    want = []
    for g in ("cold", "hot"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, p, n) for i, (_, p, n) in enumerate(ranked)]
    assert got == sorted(want)
