"""Estimates stay within their stated error; plans keep work distributed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import audits, jobs, load
from starmart.plans.dimensions import victim_age
from starmart.streaming.feeds import first_delivered


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_points_within_five_percent(spark, folder, request):
    source_dir = request.getfixturevalue(folder)
    la = spark.read.parquet(f"{source_dir}/la_crime_reports.parquet")
    nyc = spark.read.parquet(f"{source_dir}/nyc_complaints.parquet")
    exact = {(r.crime_location, r.year): r.points for r in audits.exact_distinct_points(la, nyc).collect()}
    approx = {(r.crime_location, r.year): r.points_estimate for r in audits.approx_distinct_points(la, nyc).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quartiles_within_rank_error(spark, folder, request):
    source_dir = request.getfixturevalue(folder)
    la = spark.read.parquet(f"{source_dir}/la_crime_reports.parquet")
    got = {r.area_name: r for r in audits.victim_age_quartiles(la).collect()}
    ages = {}
    for r in la.select("area_name", victim_age().alias("age")).where(F.col("age").between(1, 120)).collect():
        ages.setdefault(r.area_name, []).append(r.age)
    assert set(got) == set(ages)
    for area, values in ages.items():
        n = len(values)
        row = got[area]
        assert row.ages == n
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            below = sum(v < q for v in values)
            at_or_below = sum(v <= q for v in values)
            assert q in values
            assert below < (p + 0.01) * n and at_or_below >= (p - 0.01) * n, (area, p)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan(spark, sf0001):
    from starmart.plans import reports
    from starmart.plans.load import load_star, new_database
    from starmart.sources.tables import read_table

    db = new_database(spark)
    load_star(spark, spark.read.parquet(f"{sf0001}/feed_lines.parquet"), db, "drop")
    plan = _plan(reports.type_year(read_table(spark, db, "f_crime_data")))
    pushed = plan[plan.index("PushedFilters"):]
    assert "rpt_date_of_crime" in pushed.split("]")[0] and "crime_location" in pushed.split("]")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_python_and_no_single_partition_window(spark, sf001):
    for name in ("fact_crime", "check_duplicate_coordinates", "profile_feed_columns", "dedup_nyc_complaints"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "SinglePartition" not in plan, name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.report_lag_distribution(spark, sf001))
    assert "crm_cd_desc" not in plan and "mocodes" not in plan


def test_dedup_keeps_latest_report(spark, odd):
    got = jobs.dedup_nyc_complaints(spark, odd)
    nyc = spark.read.parquet(f"{odd}/nyc_complaints.parquet")
    assert got.count() == nyc.select("cmplnt_num").distinct().count()
    latest = nyc.groupBy("cmplnt_num").agg(
        F.max(F.when(F.col("rpt_dt").rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"), F.try_to_date(F.substring_index("rpt_dt", " ", 1), "M/d/yyyy"))).alias("want")
    )
    joined = got.join(latest, "cmplnt_num")
    assert joined.where(~F.col("reported_on").eqNullSafe(F.col("want"))).count() == 0
    assert got.drop("reported_on").exceptAll(nyc).count() == 0


def test_preview_rows_are_table_rows(spark, odd):
    got = jobs.preview_rows(spark, odd)
    la = spark.read.parquet(f"{odd}/la_crime_reports.parquet")
    assert got.count() == 10
    assert got.exceptAll(la).count() == 0


def test_first_deliveries_are_kept_without_a_shuffle_of_their_lines(spark):
    lines = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "1"), ("c", "2")], "file_name string, line string")
    marked = spark.createDataFrame([("a", None), ("b", "a"), ("c", None)], "file_name string, duplicate_of string")
    # as for rows whose size Spark cannot tell
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = first_delivered(lines, marked)
        assert "hashpartitioning" not in _plan(kept)
        assert sorted(map(tuple, kept.collect())) == [("a", "1"), ("a", "1"), ("c", "2")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_new_files_are_loaded_without_a_shuffle_of_their_lines(spark, sf0001, monkeypatch):
    taken = []
    monkeypatch.setattr(load, "_run_phases", lambda spark, lines, *_: taken.append(lines))
    lines = spark.read.parquet(f"{sf0001}/feed_lines.parquet")
    # as for rows whose size Spark cannot tell
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        load.append_delivery(spark, lines, load.new_database(spark))
        load.daily_load(spark, lines, load.new_database(spark), lines.agg(F.max("received_at")).first()[0])
        everything, latest = taken
        assert "hashpartitioning" not in _plan(everything) + _plan(latest)
        assert everything.count() == lines.count() > latest.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
