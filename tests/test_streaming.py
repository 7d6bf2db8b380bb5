"""What streams over landed files read, and how they tell repeated deliveries."""

from __future__ import annotations

import datetime as dt

from starmart.streaming import feeds, star
from starmart.streaming.feeds import DELIVERY_SCHEMA, FEED_LINE_SCHEMA


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_star_stream_reads_landed_files_once_per_batch(spark, scratch, monkeypatch):
    lines = [(f"landing/{feed}/1.csv", n, "a,b", dt.datetime(2020, 1, 1)) for feed in ("la", "nyc") for n in (1, 2)]
    spark.createDataFrame(lines, FEED_LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/1")
    plans, kept = [], spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(star, "append_delivery", lambda session, rows, *_, **__: plans.append(_plan(rows)))
    monkeypatch.setattr(star, "append_incident_lines", lambda session, west, east, *_: plans.extend(map(_plan, (west, east))))
    star.load_star_stream(spark, f"{scratch}/landing/*", "unused", None, f"{scratch}/progress").awaitTermination()
    assert len(plans) == 3
    assert all("InMemoryTableScan" in plan for plan in plans), plans
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_repeated_deliveries_name_the_earliest_equal_file(spark):
    first, second = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    contents = {
        ("landing/la/b.csv", second): ["x", "y"],
        ("landing/la/a.csv", second): ["x", "y"],
        ("landing/la/other_order.csv", second): ["y", "x"],
        ("landing/nyc/other_feed.csv", second): ["x", "y"],
        ("landing/la/only_header.csv", first): [],
        ("landing/la/only_header_too.csv", second): [],
        ("landing/la/null_line.csv", first): [None],
        ("landing/la/null_line_too.csv", second): [None],
        ("landing/la/no_arrival.csv", None): ["x", "y"],
        (None, second): ["x", "y"],
    }
    lines = [(name, n, line, at) for (name, at), rows in contents.items() for n, line in enumerate(["header", *rows], 1)]
    found = feeds.file_fingerprints(spark.createDataFrame(lines, FEED_LINE_SCHEMA))
    counts = {row.file_name: row.lines for row in found.collect()}
    assert counts == {name: len(rows) if name else 0 for (name, _), rows in contents.items()}

    def repeated(earlier):
        return {row.file_name: row.duplicate_of for row in feeds.mark_redeliveries(found, earlier).collect()}

    expected = dict.fromkeys(counts) | {
        "landing/la/b.csv": "landing/la/a.csv",
        "landing/la/only_header_too.csv": "landing/la/only_header.csv",
        "landing/la/null_line_too.csv": "landing/la/null_line.csv",
    }
    assert repeated(spark.createDataFrame([], DELIVERY_SCHEMA)) == expected
    # a file that is already recorded is no repeat of itself
    assert repeated(found.where("file_name = 'landing/la/a.csv'")) == expected


def test_lines_are_summed_and_parsed_once(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([("landing/la/1.csv", 2, "a,b", dt.datetime(2020, 1, 1))], FEED_LINE_SCHEMA)
    assert _plan(feeds.file_fingerprints(lines)).count("- Exchange ") == 1
    written = {}
    monkeypatch.setattr(feeds, "write_batch", lambda rows, path, _: written.setdefault(path.rsplit("/")[-1], _plan(rows)))
    feeds._stage_batch(lines, scratch, 0)
    for name in ("staged_la", "staged_nyc", "staged_zip", "rejects"):
        above, *kept = written[name].split("InMemoryRelation")
        assert "from_csv" in "".join(kept) and "from_csv" not in above, written[name]
