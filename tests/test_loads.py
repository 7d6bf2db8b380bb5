"""Table lifecycle and loads: drop, truncate, append, restart and daily runs."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from helpers import norm_rows
from starmart.plans import load
from starmart.plans.load import (
    append_delivery,
    create_star,
    daily_load,
    drop_star,
    load_star,
    new_database,
    restart_load,
    stage_lines,
    truncate_star,
)
from starmart.plans.feeds import FEEDS
from starmart.plans.schemas import ALL_TABLES, STAR_TABLES
from starmart.sources.tables import create_database, drop_tables, exists, merge_parts, read_table, write_table


@pytest.fixture()
def database(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:10]}"
    create_database(spark, name, f"{scratch}/{name}.db")
    return name


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/feed_lines.parquet")


def _tables(spark, db):
    return {t: norm_rows(read_table(spark, db, t).drop("id", "load_id").collect()) for t in ALL_TABLES}


def test_drop_and_truncate_give_equal_tables(spark, database, lines):
    first = {r.table_nm: r.total for r in load_star(spark, lines, database, "drop").collect()}
    before = _tables(spark, database)
    again = {r.table_nm: r.total for r in load_star(spark, lines, database, "truncate").collect()}
    assert first == again and set(first) == set(STAR_TABLES)
    assert _tables(spark, database) == before
    assert first["f_crime_data"] > 0


def test_restart_after_partial_load(spark, database, lines):
    clean = {r.table_nm: r.total for r in load_star(spark, lines, database, "drop").collect()}
    want = _tables(spark, database)
    drop_tables(spark, database, ["d_area", "d_race_type"])
    fact = read_table(spark, database, "f_crime_data")
    again = fact.limit(3).collect()
    write_table(spark.createDataFrame(again, fact.schema), database, "f_crime_data", overwrite=False)
    got = {r.table_nm: r.total for r in restart_load(spark, lines, database).collect()}
    assert got == clean
    assert _tables(spark, database) == want


def test_append_adds_unseen_members_only(spark, database, lines):
    cut = lines.agg(F.percentile_approx(F.to_date("received_at"), 0.5)).first()[0]
    early = lines.where(F.to_date("received_at") <= F.lit(cut))
    late = lines.where(F.to_date("received_at") > F.lit(cut))
    load_star(spark, early, database, "drop")
    before = {t: read_table(spark, database, t).collect() for t in STAR_TABLES}
    append_delivery(spark, late, database)
    for table in STAR_TABLES:
        after = read_table(spark, database, table)
        ids = [r.id for r in after.collect()]
        assert len(ids) == len(set(ids)), table
        old = {r.id: r for r in before[table]}
        kept = {r.id: r for r in after.collect() if r.id in old}
        assert kept == old, table
        attrs = [c for c in after.columns if c != "id"]
        if table != "f_crime_data":
            assert after.select(*attrs).distinct().count() == after.count(), table


def test_daily_run_twice_adds_nothing(spark, database, lines):
    day = lines.agg(F.max(F.to_date("received_at"))).first()[0]
    first = daily_load(spark, lines, database, day).collect()
    facts_after_first = read_table(spark, database, "f_crime_data").count()
    second = daily_load(spark, lines, database, day).collect()
    assert first and not second
    assert read_table(spark, database, "f_crime_data").count() == facts_after_first
    names = {r.file_name for r in first}
    window = lines.where(
        F.to_date("received_at").between(F.date_sub(F.lit(day), 1), F.lit(day))
        & F.col("file_name").rlike("^landing/(la|nyc)/")
    )
    assert names == {r.file_name for r in window.select("file_name").distinct().collect()}


def test_truncate_and_drop_skip_missing(spark, database):
    create_star(spark, database)
    drop_tables(spark, database, ["d_area"])
    emptied = {r.table_nm: r.total for r in truncate_star(spark, database).collect()}
    assert "d_area" not in emptied and set(emptied.values()) == {0}
    assert not exists(spark, database, "d_area")
    dropped = {r.table_nm: r.existed for r in drop_star(spark, database).collect()}
    assert dropped["d_area"] is False and dropped["f_crime_data"] is True
    assert not any(exists(spark, database, t) for t in ALL_TABLES)


def test_report_merge_is_grouping_independent(spark, scratch, lines):
    from starmart.plans.load import current_reports

    names = []
    for i in range(2):
        name = f"m_{uuid.uuid4().hex[:10]}"
        create_database(spark, name, f"{scratch}/{name}.db")
        names.append(name)
    once = norm_rows(current_reports(spark, lines, names[0]).collect())
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    half = files[: len(files) // 2]
    first = lines.where(F.col("file_name").isin(half))
    second = lines.where(~F.col("file_name").isin(half))
    current_reports(spark, second, names[1])
    current_reports(spark, first, names[1])
    again = norm_rows(current_reports(spark, lines, names[1]).collect())
    assert once == again
    keys = [r.dr_no for r in read_table(spark, names[1], "current_reports").collect()]
    assert len(keys) == len(set(keys))


def test_named_database_is_created_when_missing(spark, sf0001):
    from starmart.plans import jobs

    name = f"named_{uuid.uuid4().hex[:8]}"
    assert not spark.catalog.databaseExists(name)
    got = {r.table_nm: r.total for r in jobs.load_staging_tables(spark, sf0001, database=name).collect()}
    assert set(got) == {"staging_la_crime", "staging_nyc_crime", "staging_us_cities"}
    assert spark.catalog.databaseExists(name)


def _last_day(lines):
    return lines.agg(F.max(F.to_date("received_at"))).first()[0]


def test_daily_load_skips_files_of_a_full_load_until_truncated(spark, database, lines):
    load_star(spark, lines, database, "drop")
    before, day = _tables(spark, database), _last_day(lines)
    assert daily_load(spark, lines, database, day).count() == 0
    assert _tables(spark, database) == before
    truncate_star(spark, database)
    assert daily_load(spark, lines, database, day).count() > 0
    assert read_table(spark, database, "f_crime_data").count() > 0


class Stopped(Exception):
    """Stands for a stop of the whole job."""


def _stopping(function, calls):
    """``function``, which raises ``Stopped`` from the given number of calls on."""
    left = iter(range(calls))

    def run(*args, **kwargs):
        if next(left, None) is None:
            raise Stopped
        return function(*args, **kwargs)

    return run


@pytest.mark.parametrize(
    ("mode", "function", "calls"),
    [
        ("drop", "drop_tables", 0),
        ("drop", "stage_lines", 0),
        ("truncate", "write_partition", 2),
        ("append", "write_partition", 3),
        ("append", "write_table", 2),
        ("append", "write_table", 7),
        ("append", "record_files", 0),
    ],
)
def test_the_next_load_finishes_a_stopped_one(spark, database, lines, monkeypatch, mode, function, calls):
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    part = lines.where(F.col("file_name").isin(files[::3]))
    with monkeypatch.context() as patch:
        patch.setattr(f"starmart.plans.load.{function}", _stopping(getattr(load, function), calls))
        with pytest.raises(Stopped):
            load_star(spark, part, database, mode)
    if mode == "append":
        with pytest.raises(RuntimeError, match="pass lines that include its files"):
            append_delivery(spark, lines.where(F.col("file_name") == files[1]), database)
    append_delivery(spark, lines, database)
    held = _tables(spark, database)
    expected = _expected(spark, lines)
    assert abs(sum(held.pop("f_crime_data").values()) - sum(expected["f_crime_data"].values())) <= 1
    assert held == {name: rows for name, rows in expected.items() if name in held}
    recorded = read_table(spark, database, "loaded_files").groupBy("file_name").count().collect()
    assert {tuple(r) for r in recorded} == {(name, 1) for name in files}


_FULL: dict[str, dict] = {}


def _expected(spark, lines):
    """The tables of one full load of all lines."""
    if "tables" not in _FULL:
        name = new_database(spark)
        load_star(spark, lines, name)
        _FULL["tables"] = _tables(spark, name)
    return _FULL["tables"]


def test_failed_merge_leaves_current_reports(spark, database, lines, monkeypatch):
    first = lines.where(F.col("file_name").contains("/2015-"))
    before = norm_rows(load.current_reports(spark, first, database).collect())
    assert before
    with monkeypatch.context() as patch:
        patch.setattr("starmart.sources.tables.write_table", _stopping(write_table, 0))
        with pytest.raises(Stopped):
            load.current_reports(spark, lines, database)
    assert norm_rows(read_table(spark, database, "current_reports").collect()) == before


def test_merge_rewrites_only_touched_parts(spark, database):
    # made-up rows with a missing and a frequent key; each delivery replaces the rows of its keys
    def merge(rows):
        delta = spark.createDataFrame(rows, "k string, v int")
        seen.clear()

        def replace(held, new):
            seen.extend(r.k for r in held.collect())
            return held.join(new.select("k"), held.k.eqNullSafe(new.k), "left_anti").unionByName(new)

        return merge_parts(delta, database, "merged", ["k"], replace, parts=16)

    def files(rows):
        return {r.file for r in rows.select(F.input_file_name().alias("file")).distinct().collect()}

    seen = []
    assert merge([]).collect() == []
    first = merge([*[(str(i), i) for i in range(200)], (None, -1), *[("hot", i) for i in range(300)]])
    before, old_files = norm_rows(first.collect()), files(first)
    second = merge([("7", 700), ("new", 1)])
    assert norm_rows(second.collect()) == before - norm_rows([("7", 7)]) + norm_rows([("7", 700), ("new", 1)])
    assert 0 < len(seen) < 501
    assert 1 <= len(files(second) - old_files) <= 2 and len(old_files - files(second)) <= 2
    assert norm_rows(first.collect()) == before
    assert norm_rows(merge([]).collect()) == norm_rows(second.collect())
    third = merge([(None, -2), ("7", 7)])
    assert third.where("k IS NULL").collect() == [(None, -2)] and third.where("k = '7'").collect() == [("7", 7)]


def test_both_cities_share_one_fact_table(spark, database, sf0001):
    from starmart.plans import jobs

    west = norm_rows(jobs.fact_la(spark, sf0001, database).collect())
    east = norm_rows(jobs.fact_nyc(spark, sf0001, database).collect())
    assert west and east
    stored = read_table(spark, database, "f_crime_data")
    assert norm_rows(stored.drop("id").collect()) == west + east
    assert stored.select("id").distinct().count() == stored.count()


def test_staging_one_feed_keeps_the_other_rejects(spark, database, lines):
    create_star(spark, database)
    stage_lines(spark, lines, database)
    whole = norm_rows(read_table(spark, database, "staging_rejects").collect())
    for feed in FEEDS:
        stage_lines(spark, lines, database, feeds=[feed])
    assert norm_rows(read_table(spark, database, "staging_rejects").collect()) == whole


def test_sample_holds_the_first_lines_of_a_feed(spark):
    from starmart.plans.runs import sample_feed

    # files made up for the test; the first has only a header
    texts = {"a": ["h1,h2"], "b": ["k1,k2", "1,x", "2,y"], "c": ["h1,h2", "3,z", "4,w"]}
    rows = [(f"landing/la/{name}.csv", i, line) for name, own in texts.items() for i, line in enumerate(own, start=1)]
    rows.append(("landing/nyc/0.csv", 2, "9,n"))
    table = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(3)
    found = sample_feed(spark, table, "la", 3)
    assert found.dtypes == [("h1", "int"), ("h2", "string")]
    assert [tuple(r) for r in found.collect()] == [(1, "x"), (2, "y"), (3, "z")]
    assert sample_feed(spark, table, "zip", 3).count() == 0
