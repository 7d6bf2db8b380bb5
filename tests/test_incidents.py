"""The fact with one row per delivered line, loads from files, and stored-star reports."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import norm_rows
from starmart.plans import incidents, jobs, reports, runs
from starmart.plans.load import load_folder, load_star, new_database
from starmart.plans.schemas import ALL_TABLES, LA_COLUMNS, NYC_COLUMNS, ddl
from starmart.sources.files import delivered_lines
from starmart.sources.tables import read_table, truncate_tables

# all reports below are made up for the test
LA = [
    {"dr_no": "1", "date_occ": "01/04/2016", "crm_cd": "510", "vict_age": "30", "vict_sex": "F", "vict_descent": "B", "lat": "0", "lon": "0"},
    {"dr_no": "1", "date_occ": "01/04/2016", "crm_cd": "510", "vict_age": "30", "vict_sex": "F", "vict_descent": "B", "lat": "0", "lon": "0"},
    {"dr_no": "2", "date_occ": None, "crm_cd": "624", "vict_age": "0", "vict_sex": "m", "vict_descent": "-", "lat": "34.1", "lon": None},
]
NYC = [
    {"cmplnt_num": Decimal(7), "cmplnt_fr_dt": None, "rpt_dt": "01/10/2016", "susp_race": " ", "vic_race": None, "susp_sex": "M", "vic_sex": "E", "susp_age_group": "-942", "vic_age_group": "65+"},
]


@pytest.fixture(scope="module")
def rows(spark):
    def frame(columns, given):
        return spark.createDataFrame([tuple(r.get(n) for n, _ in columns) for r in given], ddl(columns))

    codes = spark.createDataFrame([("B", "Black")], "descent_code string, descent_desc string")
    return incidents.incident_rows(frame(LA_COLUMNS, LA), frame(NYC_COLUMNS, NYC), codes)


def test_each_line_is_one_fact_row(spark, rows):
    fact = incidents.load_incidents(spark, rows, new_database(spark))
    names = "crime_location incident_no rpt_date_of_crime suspect_race vic_race suspect_age_group vic_age_group suspect_gender vic_gender latitude longitude"
    got = norm_rows(fact.select(*names.split()).collect())
    first = ("LAX", "1", dt.date(2016, 1, 4), "UNKNOWN", "Black", "UNKNOWN", "25-44", "U", "F", "0", "0")
    want = [
        first,
        first,
        ("LAX", "2", None, "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "U", "U", "34.1", None),
        ("NYC", "7", dt.date(2016, 1, 10), "N/A", None, "UNKNOWN", "65+", "M", "U", None, None),
    ]
    assert got == norm_rows(want)
    stored = fact.collect()
    assert len({r.id for r in stored}) == 4
    for label, key in (("suspect_race", "suspect_race_id"), ("vic_race", "vic_race_id"), ("vic_gender", "vic_gender_id")):
        assert all((r[label] is None) == (r[key] is None) for r in stored)
        assert len({(r[label], r[key]) for r in stored}) == len({r[key] for r in stored})
    points = {(r.latitude, r.longitude): r.location_id for r in stored}
    assert points[None, None] is None and len({*points.values()} - {None}) == 2


def test_current_incidents_follow_deliveries_in_any_order(spark):
    # made-up lines: report 1 is corrected by b, equally old lines go by file and line, 9 has no number
    at = [dt.datetime(2016, 2, day) for day in (1, 2, 3)]
    west = [
        ({"dr_no": "1", "crm_cd": "510", "vict_descent": "B", "lat": "1", "lon": "2"}, ("a", 2, at[0])),
        ({"dr_no": "1", "crm_cd": "624", "vict_descent": None, "lat": None, "lon": "2"}, ("b", 2, at[1])),
        ({"dr_no": "2", "crm_cd": "1"}, ("b", 3, at[1])),
        ({"dr_no": "2", "crm_cd": "2"}, ("b", 10, at[1])),
        ({"dr_no": None, "crm_cd": "9"}, ("b", 11, at[1])),
    ]
    east = [({"cmplnt_num": Decimal(1), "pd_cd": code, "vic_race": race}, (file, 2, at[2])) for code, race, file in ((5, "X", "c"), (6, "Y", "d"))]
    origin = [("file_name", "string"), ("line_no", "bigint"), ("received_at", "timestamp_ntz")]
    codes = spark.createDataFrame([("B", "Black")], "descent_code string, descent_desc string")

    def merge(database, files):
        def frame(columns, given):
            rows = [(*[r.get(n) for n, _ in columns], *where) for r, where in given if where[0] in files]
            return spark.createDataFrame(rows, ddl([*columns, *origin]))

        return incidents.merge_incidents(spark, frame(LA_COLUMNS, west), frame(NYC_COLUMNS, east), codes, database).collect()

    def labels(stored):
        return {(r.crime_location, r.incident_no): (r.crime_code, r.vic_race, r.latitude, r.received_at) for r in stored}

    want = {
        ("LAX", "1"): (624, "UNKNOWN", None, at[1]),
        ("LAX", "2"): (2, "UNKNOWN", None, at[1]),
        ("NYC", "1"): (6, "Y", None, at[2]),
    }
    ours = new_database(spark)
    first = merge(ours, "a")
    assert labels(first) == {("LAX", "1"): (510, "Black", "1", at[0])}
    merge(ours, "c")
    stored = merge(ours, "bd")
    assert labels(stored) == want and len({r.id for r in stored}) == 3
    assert {r.id for r in stored if r.crime_location == "LAX" and r.incident_no == "1"} == {first[0].id}
    races = {r.race: r.id for r in read_table(spark, ours, "d_incident_race").collect()}
    assert races.keys() == {"UNKNOWN", "Black", "X", "Y"}
    assert all(races[r.vic_race] == r.vic_race_id for r in stored)
    assert sorted(merge(ours, "abcd")) == sorted(stored)
    other = new_database(spark)
    for file in "dcba":
        backwards = merge(other, file)
    assert labels(backwards) == want


def test_trend_periods(rows):
    got = {
        (r.grain, r.period_start): r.total
        for r in incidents.trend_by_grain(rows, attributes=["vic_gender"]).where("value = 'F'").collect()
    }
    assert got == {
        ("day", dt.date(2016, 1, 4)): 2,
        ("week", dt.date(2016, 1, 4)): 2,
        ("month", dt.date(2016, 1, 1)): 2,
        ("year", dt.date(2016, 1, 1)): 2,
    }
    with pytest.raises(ValueError):
        incidents.trend_by_grain(rows, grains=["decade"])


def test_matrix_shares_add_up(spark, rows, sf0001):
    got = {tuple(r) for r in incidents.suspect_victim_matrix(rows).where("attribute = 'gender'").collect()}
    assert got == {
        ("LAX", "2016", "gender", "U", "F", 2, 1.0),
        ("LAX", None, "gender", "U", "U", 1, 1.0),
        ("NYC", "2016", "gender", "M", "U", 1, 1.0),
    }
    whole = jobs.suspect_victim_matrix(spark, sf0001).groupBy("crime_location", "year", "attribute").agg(F.sum("share"))
    assert all(abs(r[3] - 1) < 1e-9 for r in whole.collect())


def test_lines_of_files_are_numbered_across_blocks(spark, tmp_path):
    # made-up files: one of many blocks, one with a blank in its name, a line break within a line and an empty line
    long = [f"line {i}" for i in range(5000)]
    texts = {"landing/la/a.csv": long, "landing/nyc/b c+d.csv": ["head", "x\ry", "", "last"]}
    for name, lines in texts.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = delivered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted(
        (name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)
    )


def test_folder_load_equals_load_of_its_lines(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/feed_lines.parquet")
    for row in lines.groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines")).collect():
        path = tmp_path / row.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{x.line}\n" for x in row.lines).encode())
    ours, other = new_database(spark), new_database(spark)
    files = load_folder(spark, str(tmp_path), ours).collect()
    load_star(spark, lines, other)
    for table in ALL_TABLES:
        assert norm_rows(read_table(spark, ours, table).drop("id", "load_id").collect()) == norm_rows(
            read_table(spark, other, table).drop("id", "load_id").collect()
        ), table
    counted = {r.file_name: r["count"] for r in lines.where("line_no > 1").groupBy("file_name").count().collect()}
    assert {r.file_name: r.data_lines for r in files if r.data_lines} == counted
    staged = sum(read_table(spark, ours, t).count() for t in ALL_TABLES if t.startswith("staging_"))
    assert sum(r.staged_rows for r in files) == staged


def test_stored_star_is_reported_without_its_staged_rows(spark, sf0001):
    name = f"stored_{uuid.uuid4().hex[:8]}"
    fact = jobs.fact_crime(spark, sf0001, database=name)
    truncate_tables(spark, name, ["staging_la_crime", "staging_nyc_crime"])
    got = runs.stored_reports(spark, name)
    areas = got.where("report = 'report_area_year'").select("total", "crime_location", "label", "year")
    assert norm_rows(areas.collect()) == norm_rows(jobs.report_area_year(spark, sf0001).collect())
    counts = {r.label: r.total for r in got.where("report = 'check_table_counts'").collect()}
    assert counts["f_crime_data"] == fact.count() > 0


def test_reference_check_counts_null_and_unknown_ids(spark):
    # made-up facts: location -1 names no member
    ids = "suspect_race_id long, vic_race_id long, suspect_age_id long, vic_age_id long, location_id long"
    fact = spark.createDataFrame([("LAX", 0, 0, 0, None, -1), ("LAX", 0, 9, 0, 0, 0)], f"crime_location string, {ids}")
    members = spark.createDataFrame([(0,)], "id long")
    got = reports.reference_check(fact, {t: members for t in reports.REFERENCES.values()})
    assert {(r.column_nm, r.total, r.null_ids, r.unknown_ids) for r in got.collect()} == {
        ("suspect_race_id", 2, 0, 0),
        ("vic_race_id", 2, 0, 1),
        ("suspect_age_id", 2, 0, 0),
        ("vic_age_id", 2, 1, 0),
        ("location_id", 2, 0, 1),
    }
