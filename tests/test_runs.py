"""Whole runs: the tables they create, and the checks and reports they leave behind."""

from __future__ import annotations

import uuid
from collections import Counter

import pyarrow.parquet as pq

from starmart.plans import jobs
from starmart.plans.schemas import STAR_TABLES
from starmart.sources.tables import read_table

LAYOUTS = {
    "d_age_group": "id bigint, age_group string, age int",
    "d_area": "id bigint, area_cd string, area_name string",
    "d_coordinates": "id bigint, latitude string, longitude string, lat_lon string",
    "d_gender_type": "id bigint, gender string, gender_desc string",
    "d_jurisdiction": "id bigint, juris_cd int, juris_desc string",
    "d_race_type": "id bigint, race string",
    "d_us_cities": "id bigint, city string, state string, zip string, lat string, lon string",
}
STAGED = {"staging_la_crime": "la_crime_reports", "staging_nyc_crime": "nyc_complaints", "staging_us_cities": "zip_places"}


def _database() -> str:
    return f"runs_{uuid.uuid4().hex[:10]}"


def test_created_tables_are_described(spark, sf0001):
    name = _database()
    found: dict[str, list] = {}
    for row in jobs.create_star_tables(spark, sf0001, database=name).orderBy("table_nm", "position").collect():
        found.setdefault(row.table_nm, []).append((row.position, row.column_nm, row.data_type))
    assert found.keys() == {*STAR_TABLES, *STAGED}
    for table, layout in LAYOUTS.items():
        assert found[table] == [(i, *column.split()) for i, column in enumerate(layout.split(", "), 1)], table
    for table, source in STAGED.items():
        assert [c for _, c, _ in found[table]] == pq.read_schema(f"{sf0001}/{source}.parquet").names
    assert found["f_crime_data"][0] == (1, "id", "bigint") and len(found["f_crime_data"]) == 12
    assert all(read_table(spark, name, table).isEmpty() for table in found)
    spark.sql(f"INSERT INTO {name}.d_race_type VALUES (5, 'kept')")
    jobs.create_star_tables(spark, sf0001, database=name)
    assert read_table(spark, name, "d_race_type").collect() == [(5, "kept")]


def _expected_reports(spark, name):
    """Group sizes of the stored fact, counted row by row: races of 2012, areas and types of 2014 to 2016."""
    facts = [(r, r.rpt_date_of_crime.year) for r in read_table(spark, name, "f_crime_data").collect() if r.rpt_date_of_crime]
    races = Counter(r.suspect_race_id for r, year in facts if r.crime_location == "NYC" and year == 2012)
    areas = Counter((r.crime_location, r.area_or_boro, year) for r, year in facts if 2014 <= year <= 2016)
    return sorted(races.values()), sorted(areas.values())


def _totals(spark, name, table):
    return sorted(r.total for r in read_table(spark, name, table).collect())


def test_report_run_leaves_its_reports(spark, sf0001):
    name = _database()
    summary = {r.table_nm: (r.step, r.total) for r in jobs.load_and_report(spark, sf0001, database=name).collect()}
    races, areas = _expected_reports(spark, name)
    assert areas
    assert _totals(spark, name, "report_race_year") == races
    assert _totals(spark, name, "report_area_year") == areas
    counts = {r.table_nm: r.total for r in read_table(spark, name, "report_table_counts").collect()}
    assert counts == {table: read_table(spark, name, table).count() for table in STAR_TABLES}
    assert {table: total for table, (step, total) in summary.items() if step == "load"} == counts
    assert summary["report_area_year"] == ("report", len(areas))


def test_exploration_run_leaves_its_checks(spark, sf0001):
    name = _database()
    jobs.explore_load_check(spark, sf0001, database=name).collect()
    races, areas = _expected_reports(spark, name)
    fact = read_table(spark, name, "f_crime_data")
    assert _totals(spark, name, "draft_race_year") == races
    drafts = _totals(spark, name, "draft_area_year_first10")
    assert len(drafts) == min(10, len(areas)) and not Counter(drafts) - Counter(areas)
    assert {r.crime_location: r.total for r in read_table(spark, name, "check_source_counts").collect()} == Counter(
        r.crime_location for r in fact.select("crime_location").collect()
    )
    lines = spark.read.parquet(f"{sf0001}/feed_lines.parquet").where("line_no > 1")
    for feed in ("la", "nyc"):
        held = lines.where(lines.file_name.contains(f"{feed}/")).count()
        assert read_table(spark, name, f"sample_{feed}").count() == min(1000, held)
