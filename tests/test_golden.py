"""A small hand-made star whose results were worked out by reading the load rules.

All rows below are made up for the test.  ``BLANK`` is one space; columns
not listed are NULL.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans import dimensions, facts, reports
from starmart.plans.jobs import constraint_report
from starmart.plans.schemas import LA_COLUMNS, NYC_COLUMNS, ZIP_COLUMNS, ddl
from starmart.operators.quality import repeated_groups, table_counts

B = " "
NYC_FIELDS = [
    "cmplnt_num", "cmplnt_fr_dt", "rpt_dt", "pd_cd", "pd_desc", "boro_nm", "prem_typ_desc",
    "jurisdiction_code", "juris_desc", "susp_age_group", "susp_race", "vic_age_group", "vic_race",
    "latitude", "longitude", "lat_lon",
]
NYC_ROWS = [
    (1, "01/01/2012", "01/02/2012", 101, "ASSAULT", "BRONX", "STREET", 0, "CITY", "25-44", "WHITE", "<18", "BLACK", "40.8", "-73.9", "(40.8, -73.9)"),
    (2, "01/01/2012", "01/02/2012", 101, "ASSAULT", "BRONX", "STREET", 0, "CITY", "25-44", "WHITE", "<18", "BLACK", "40.8", "-73.9", "(40.8, -73.9)"),
    (3, None, "12/31/2012", 102, "THEFT", "QUEENS", "STORE", 1, "TRANSIT", B, B, "65+", B, "40.7", "-73.8", "(40.7, -73.8)"),
    (4, "06/15/2012", "06/15/2012", 102, "THEFT", "QUEENS", "STORE", 0, "CITY", None, "UNKNOWN", "25-44", "OTHER", "40.7", "-73.8", "(40.7,-73.8)"),
    (5, "01/01/2014", "01/03/2014", 101, "ASSAULT", None, "PARK", None, "OTHER", "18-24", "WHITE HISPANIC", "UNKNOWN", "WHITE", None, None, None),
    (6, "12/31/2014", "01/01/2015", 101, "ASSAULT", B, "PARK", 0, "CITY", "<18", "BLACK", "25-44", "WHITE", "40.8", "-73.9", "(40.8, -73.9)"),
    (7, "01/01/2017", "01/01/2017", 103, "FRAUD", "BRONX", "BANK", 0, "CITY", None, None, None, None, "40.8", "-73.9", "(40.8, -73.9)"),
]
LA_FIELDS = ["dr_no", "date_occ", "area_name", "crm_cd", "crm_cd_desc", "vict_age", "vict_descent", "premis_desc", "lat", "lon"]
LA_ROWS = [
    ("1", "12/31/2016", "Central", "510", "CAR THEFT", "30", "B", "STREET", "34.05", "-118.25"),
    ("2", "12/31/2016", "Central", "510", "CAR THEFT", "30", "B", "STREET", "34.06", "-118.26"),
    ("3", "01/01/2017", "Harbor", "624", "BATTERY", "0", "W", "PARK", "33.75", "-118.29"),
    ("4", "12/31/2018", "Harbor", "624", "BATTERY", "70", "H", "PARK", "33.75", "-118.29"),
    ("5", "03/05/2018", None, "310", "BURGLARY", "-2", None, "HOUSE", None, None),
    ("6", "01/01/2019", "Central", "310", "BURGLARY", None, "B", "HOUSE", "34.05", "-118.25"),
]
ZIP_ROWS = [
    ("00901", "Eastport", "NY", "40.75", "-73.99", -5),
    ("00901", "Eastport", "NY", "40.75", "-73.99", -4),
    ("90001", "Westport", "CA", "33.97", "-118.25", -8),
]


def _frame(spark, columns, fields, rows):
    full = []
    for row in rows:
        given = dict(zip(fields, row))
        full.append(tuple(given.get(name) for name, _ in columns))
    return spark.createDataFrame(full, ddl(columns))


@pytest.fixture(scope="module")
def star(spark):
    from decimal import Decimal

    nyc_rows = [(Decimal(r[0]),) + r[1:] for r in NYC_ROWS]
    nyc = _frame(spark, NYC_COLUMNS, NYC_FIELDS, nyc_rows)
    la = _frame(spark, LA_COLUMNS, LA_FIELDS, LA_ROWS)
    zips = _frame(spark, ZIP_COLUMNS, ["zip", "city", "state", "latitude", "longitude", "timezone"], ZIP_ROWS)
    dims = dimensions.build_dimensions(spark, la, nyc, zips)
    fact = facts.build_fact(la, nyc, dims)
    return {**dims, "f_crime_data": fact}


def test_age_dimension(star):
    got = sorted(tuple(r) for r in star["d_age_group"].collect())
    assert got == [(0, "UNKNOWN", -2), (1, "UNKNOWN", 0), (2, "<18", 0), (3, "25-44", 30), (4, "<65", 70)]


def test_race_dimension(star):
    got = sorted(tuple(r) for r in star["d_race_type"].collect())
    assert got == [(0, "BLACK"), (1, "N/A"), (2, "UNKNOWN"), (3, "WHITE"), (4, "WHITE HISPANIC")]


def test_table_counts(star):
    got = {r.table_nm: r.total for r in table_counts(star).collect()}
    assert got == {
        "d_age_group": 5, "d_area": 6, "d_coordinates": 4, "d_gender_type": 3,
        "d_jurisdiction": 3, "d_race_type": 5, "d_us_cities": 2, "f_crime_data": 14,
    }


def test_source_counts(star):
    got = sorted(tuple(r) for r in reports.source_counts(star["f_crime_data"]).collect())
    assert got == [(6, "NYC"), (8, "LAX")]


def test_shared_coordinates(star):
    got = sorted(tuple(r) for r in repeated_groups(star["d_coordinates"], ["latitude", "longitude"]).collect())
    assert got == [("40.7", "-73.8", 2), ("40.7", "-73.8", 2)]


def test_race_year(star):
    got = sorted(tuple(r) for r in reports.race_year(star["f_crime_data"], star["d_race_type"]).collect())
    assert got == [(1, 1, "N/A", "2012"), (1, 2, "UNKNOWN", "2012"), (1, 3, "WHITE", "2012")]


def test_race_year_relabelled(star):
    got = sorted(tuple(r) for r in reports.race_year_relabelled(star["f_crime_data"], star["d_race_type"]).collect())
    assert got == [(1, "UNKNOWN", "2012"), (1, "UNKNOWN", "2012"), (1, "WHITE", "2012")]


def test_area_year_in_order(star):
    got = [tuple(r) for r in reports.area_year(star["f_crime_data"]).collect()]
    assert got == [(1, "NYC", "N/A", "2014"), (1, "NYC", "N/A", "2014"), (1, "LAX", "Central", "2016")]


def test_type_year_in_order(star):
    got = [tuple(r) for r in reports.type_year(star["f_crime_data"]).collect()]
    assert got[0] == (4, "BATTERY", "2017")
    assert sorted(got[1:]) == [(1, "BATTERY", "2018"), (1, "BURGLARY", "2018")]


def test_dates_fall_back_to_report_date(star):
    nyc = star["f_crime_data"].where("crime_location = 'NYC'")
    dates = {r.rpt_date_of_crime for r in nyc.collect()}
    assert dt.date(2012, 12, 31) in dates


def test_constraints_clean(star):
    assert all(r.violations == 0 for r in constraint_report(star).collect())


def test_constraints_catch_planted_violations(spark, star):
    # made-up rows: a repeated id, a NULL id and a 101-byte description
    bad = spark.createDataFrame(
        [(0, "BLACK"), (0, "BLACK"), (None, "X" * 51)], "id bigint, race string"
    )
    got = {
        (r.rule, r.column_nm): r.violations
        for r in constraint_report({**star, "d_race_type": bad}).collect()
        if r.table_nm == "d_race_type"
    }
    assert got == {("not_null", "id"): 1, ("unique", "id"): 2, ("max_length", "race"): 1}
