"""Ready-made jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(one Parquet file per table: ``la_crime_reports``, ``nyc_complaints``,
``zip_places``, ``descent_codes`` and ``feed_lines``) and returns a lazy
DataFrame.  The western and eastern feed tables stand for the staged rows of
the star, so dimension, fact and report jobs can run without a catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import surrogate_key
from starmart.operators.quality import (
    key_violations,
    length_violations,
    repeated_groups,
    table_counts,
    value_domain,
)
from starmart.plans import audits, dimensions, facts, incidents, reports, trends
from starmart.plans.dimensions import NOT_AVAILABLE
from starmart.plans.facts import usable_point
from starmart.plans.feeds import read_source
from starmart.plans.schemas import DIMENSION_COLUMNS, DIMENSION_TABLES, FACT_TABLE, MAX_LENGTHS
from starmart.session import checkpointed


def _la(spark, d):
    return read_source(spark, d, "la_crime_reports")


def _nyc(spark, d):
    return read_source(spark, d, "nyc_complaints")


def _zips(spark, d):
    return read_source(spark, d, "zip_places")


def _feed_lines(spark, d):
    return read_source(spark, d, "feed_lines", parallel=True)


def star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The seven dimensions and the fact, built from the source folder."""
    la, nyc, zips = _la(spark, source_dir), _nyc(spark, source_dir), _zips(spark, source_dir)
    dims = dimensions.build_dimensions(spark, la, nyc, zips)
    return {**dims, FACT_TABLE: facts.build_fact(la, nyc, dims)}


def _fact_inputs(spark, d):
    la, nyc = _la(spark, d), _nyc(spark, d)
    race = dimensions.with_ids(dimensions.race_members(nyc), "d_race_type")
    age = dimensions.with_ids(dimensions.age_group_members(la), "d_age_group")
    coords = dimensions.with_ids(dimensions.coordinate_members(nyc), "d_coordinates")
    return la, nyc, race, age, coords


def _fact_rows(spark, d):
    """The fact's rows without their own ids, for reports that never read them.

    Skipping the numbering saves a sort of the whole fact, and a filter on
    one city prunes the other city's branch before any lookup runs.
    """
    la, nyc, race, age, coords = _fact_inputs(spark, d)
    rows = facts.fact_la(la, race, age, coords).unionByName(facts.fact_nyc(nyc, race, age, coords))
    return rows, race


# ---- dimensions -------------------------------------------------------------


def dim_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct boroughs and areas of both feeds, tagged by source, with ids."""
    members = dimensions.area_members(_nyc(spark, source_dir), _la(spark, source_dir))
    return dimensions.with_ids(members, "d_area")


def dim_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct eastern coordinate triples, with ids."""
    return dimensions.with_ids(dimensions.coordinate_members(_nyc(spark, source_dir)), "d_coordinates")


def dim_coordinates_la(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct western coordinate pairs with the point text built, with ids."""
    members = dimensions.la_coordinate_members(_la(spark, source_dir))
    return surrogate_key(members, ["latitude", "longitude"])


def dim_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct suspect race labels, blanks as 'N/A', with ids."""
    return dimensions.with_ids(dimensions.race_members(_nyc(spark, source_dir)), "d_race_type")


def dim_jurisdiction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct jurisdiction code and description pairs, with ids."""
    return dimensions.with_ids(
        dimensions.jurisdiction_members(_nyc(spark, source_dir)), "d_jurisdiction"
    )


def dim_age_unknown(spark: SparkSession, source_dir: str) -> DataFrame:
    """'UNKNOWN' members for ages that read as 0 or have a hyphen."""
    return dimensions.unknown_age_members(_la(spark, source_dir))


def dim_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct hyphen-free victim ages with their band labels."""
    return dimensions.age_band_members(_la(spark, source_dir))


def dim_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown and banded ages side by side, with ids."""
    return dimensions.with_ids(dimensions.age_group_members(_la(spark, source_dir)), "d_age_group")


def dim_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct places of the ZIP list, with ids."""
    return dimensions.with_ids(dimensions.place_members(_zips(spark, source_dir)), "d_us_cities")


def surrogate_key_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense ids for the coordinate members in (latitude, longitude, lat_lon) order."""
    return dim_coordinates(spark, source_dir)


# ---- facts ------------------------------------------------------------------


def _write_fact(spark, d, database, cities):
    """Add the members that the fact refers to, then replace the rows of ``cities`` in it."""
    from starmart.plans.load import append_members, create_star, next_id
    from starmart.sources.tables import read_table, write_table

    db = _database(spark, database)
    create_star(spark, db)
    la, nyc = _la(spark, d), _nyc(spark, d)
    members = {
        "d_race_type": dimensions.race_members(nyc),
        "d_age_group": dimensions.age_group_members(la),
        "d_coordinates": dimensions.coordinate_members(nyc),
    }
    for name, rows in members.items():
        append_members(spark, db, name, rows, [c for c, _ in DIMENSION_COLUMNS[name]], dimensions.ID_ORDER[name])
    race, age, coords = (read_table(spark, db, name) for name in members)
    builders = {"LAX": (facts.fact_la, la), "NYC": (facts.fact_nyc, nyc)}
    rows = reduce(DataFrame.unionByName, [build(staged, race, age, coords) for build, staged in map(builders.get, cities)])
    others = read_table(spark, db, FACT_TABLE).where(~F.col("crime_location").isin(cities))
    # stored apart, as they are part of the table that is written
    kept = None if others.isEmpty() else checkpointed(others)
    fact = surrogate_key(rows, facts.FACT_NAMES, start=next_id(kept) if kept else 0).select("id", *facts.FACT_NAMES)
    write_table(fact.unionByName(kept) if kept else fact, db, FACT_TABLE)
    return read_table(spark, db, FACT_TABLE).where(F.col("crime_location").isin(cities))


def fact_la(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the western fact rows, with the star's lookups and merges, and return them.

    Earlier western rows are replaced; eastern ones stay.
    """
    return _write_fact(spark, source_dir, database, ["LAX"]).drop("id")


def fact_nyc(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the eastern fact rows, with the star's lookups and merges, and return them.

    Earlier eastern rows are replaced; western ones stay.
    """
    return _write_fact(spark, source_dir, database, ["NYC"]).drop("id")


def fact_crime(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the incident fact: both sources, each row with a unique id."""
    return _write_fact(spark, source_dir, database, ["LAX", "NYC"])


def _incident_rows(spark, d):
    codes = read_source(spark, d, "descent_codes")
    return incidents.incident_rows(_la(spark, d), _nyc(spark, d), codes)


def suspect_victim_gender_fact(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the fact with one row per delivered line, suspect and victim sex included."""
    return incidents.load_incidents(spark, _incident_rows(spark, source_dir), _database(spark, database))


def fact_corrected(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the fact with one row per delivered line; return it without the sexes."""
    fact = suspect_victim_gender_fact(spark, source_dir, database)
    return fact.select(*[name for name, _ in incidents.INCIDENT_COLUMNS])


def _city_lines(spark, d):
    """The delivered lines of both cities that can be staged, and the descent codes."""
    from starmart.plans.feeds import LA_FEED, NYC_FEED
    from starmart.sources.delimited import classify

    lines, codes = _feed_lines(spark, d), read_source(spark, d, "descent_codes")
    return *(classify(lines, feed).where("reason IS NULL") for feed in (LA_FEED, NYC_FEED)), codes


def incident_version_history(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Merge the delivered lines into the stored history of incidents; return all versions."""
    return incidents.merge_versions(spark, *_city_lines(spark, source_dir), _database(spark, database))


def fact_current_incidents(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Merge the delivered lines into the fact with one current row per incident; return it."""
    fact = incidents.merge_incidents(spark, *_city_lines(spark, source_dir), _database(spark, database))
    return fact.select(*[name for name, _ in incidents.INCIDENT_COLUMNS], "received_at")


def fact_la_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One analysis row per western report line."""
    return facts.la_incidents(_la(spark, source_dir), read_source(spark, source_dir, "descent_codes"))


def fact_nyc_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One analysis row per eastern complaint line."""
    return facts.nyc_incidents(_nyc(spark, source_dir))


def fact_labelled_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with member labels in place of ids."""
    la, nyc, race, age, coords = _fact_inputs(spark, source_dir)
    rows = facts.fact_la(la, race, age, coords).unionByName(facts.fact_nyc(nyc, race, age, coords))
    return facts.labelled(rows, race, age, coords)


def incident_multiplicity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows, incident numbers and fact rows per source."""
    la, nyc, race, age, coords = _fact_inputs(spark, source_dir)

    def figures(source, staged, number, fact_rows):
        s = staged.agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_distinct(number).alias("incidents"),
            F.lit(None).cast("long").alias("fact_rows"),
        )
        f = fact_rows.agg(
            F.lit(None).cast("long").alias("staged_rows"),
            F.lit(None).cast("long").alias("incidents"),
            F.count(F.lit(1)).alias("fact_rows"),
        )
        return s.unionByName(f).agg(
            *[F.max(c).cast("long").alias(c) for c in ("staged_rows", "incidents", "fact_rows")]
        ).select(F.lit(source).alias("crime_location"), "staged_rows", "incidents", "fact_rows")

    return figures("LAX", la, "dr_no", facts.fact_la(la, race, age, coords)).unionByName(
        figures("NYC", nyc, "cmplnt_num", facts.fact_nyc(nyc, race, age, coords))
    )


# ---- checks -----------------------------------------------------------------


def check_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each dimension and of the fact.

    Counts do not depend on ids, so only the three dimensions the fact looks
    up are numbered; the others and the fact are counted as built.
    """
    la, nyc, zips = _la(spark, source_dir), _nyc(spark, source_dir), _zips(spark, source_dir)
    members = dimensions.build_members(spark, la, nyc, zips)
    la_rows, nyc_rows, race, age, coords = _fact_inputs(spark, source_dir)
    fact_rows = facts.fact_la(la_rows, race, age, coords).unionByName(
        facts.fact_nyc(nyc_rows, race, age, coords)
    )
    counted = {name: members[name] for name in DIMENSION_TABLES}
    counted.update({"d_race_type": race, "d_age_group": age, "d_coordinates": coords})
    counted[FACT_TABLE] = fact_rows
    return table_counts(counted)


def check_source_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per source city."""
    return reports.source_counts(_fact_rows(spark, source_dir)[0])


def check_duplicate_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinate members whose (latitude, longitude) pair is shared."""
    return repeated_groups(dim_coordinates(spark, source_dir), ["latitude", "longitude"])


def check_race_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned suspect race labels of the eastern feed."""
    return value_domain(_nyc(spark, source_dir), "susp_race", NOT_AVAILABLE)


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared id and length rules of the built star, with violation counts."""
    return constraint_report(star(spark, source_dir))


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Id and length rules over a dict of star tables."""
    out = None
    for name in [*DIMENSION_TABLES, FACT_TABLE]:
        df = tables[name]
        part = key_violations(df, name)
        limits = [(c, n) for t, c, n in MAX_LENGTHS if t == name]
        if limits:
            part = part.unionByName(length_violations(df, name, limits))
        out = part if out is None else out.unionByName(part)
    return out


# ---- reports ----------------------------------------------------------------


def report_race_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eastern fact rows of 2012 per suspect race id and label."""
    fact, race = _fact_rows(spark, source_dir)
    return reports.race_year(fact, race)


def report_race_year_relabelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eastern fact rows of 2012 per suspect race label, 'N/A' shown as UNKNOWN."""
    fact, race = _fact_rows(spark, source_dir)
    return reports.race_year_relabelled(fact, race)


def report_area_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of 2014-2016 per source, area and year, sorted by year and count."""
    return reports.area_year(_fact_rows(spark, source_dir)[0])


def report_area_year_first10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten rows of the area report."""
    return reports.area_year_first(_fact_rows(spark, source_dir)[0], 10)


def report_type_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Western fact rows of 2017-2018 per crime description and year."""
    return reports.type_year(_fact_rows(spark, source_dir)[0])


def report_premises_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per source, premises type and year."""
    return reports.premises_year(_fact_rows(spark, source_dir)[0])


def trend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per source and month."""
    return reports.trend_by_month(_fact_rows(spark, source_dir)[0])


def cities_side_by_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per year, one column per city."""
    return reports.cities_side_by_side(_fact_rows(spark, source_dir)[0])


def report_trend_by_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per city over days, weeks, months and years, by nine attributes."""
    return incidents.trend_by_grain(_incident_rows(spark, source_dir))


def decade_trends(spark: SparkSession, source_dir: str, first_year: int = 2010, last_year: int = 2019) -> DataFrame:
    """What rose or fell over the years, per city and value of nine attributes."""
    return trends.decade_trends(_incident_rows(spark, source_dir), first_year, last_year)


def compare_crime_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both cities' incidents by year and type of crime, under common names."""
    return trends.compare_crime_types(_incident_rows(spark, source_dir))


def near_repeat_incidents(spark: SparkSession, source_dir: str, km: float = 0.2, days: int = 14) -> DataFrame:
    """Incidents per city and type, and those with another of their type near in place and time."""
    rows = _incident_rows(spark, source_dir)
    lat, lon = usable_point("latitude", "longitude")
    located = rows.select(
        "crime_location", "crime_desc", "incident_no", F.col("rpt_date_of_crime").alias("day"), lat.alias("latitude"), lon.alias("longitude")
    )
    return trends.near_repeats(located, km, days)


def suspect_victim_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suspects against victims by race, age group and sex, per city and year."""
    return incidents.suspect_victim_matrix(_incident_rows(spark, source_dir))


def suspect_victim_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct eastern complaints per suspect sex, victim sex and premises."""
    return audits.complaints_by_sex(_nyc(spark, source_dir))


def report_lag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source and reporting-lag bucket."""
    return audits.lag_distribution(_la(spark, source_dir), _nyc(spark, source_dir))


# ---- audits -----------------------------------------------------------------


def profile_feed_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every feed column."""
    return audits.profile_feeds(
        {
            "la_crime_reports": _la(spark, source_dir),
            "nyc_complaints": _nyc(spark, source_dir),
            "zip_places": _zips(spark, source_dir),
        }
    )


def date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, unreadable and readable date text, and the readable range."""
    return audits.date_audit(
        {
            "la_crime_reports": (_la(spark, source_dir), ["date_rptd", "date_occ"]),
            "nyc_complaints": (_nyc(spark, source_dir), ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"]),
        }
    )


def code_description_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes carrying more than one description."""
    la, nyc = _la(spark, source_dir), _nyc(spark, source_dir)
    return audits.code_conflicts(
        [
            ("crm_cd", la, "crm_cd", "crm_cd_desc"),
            ("pd_cd", nyc, "pd_cd", "pd_desc"),
            ("ky_cd", nyc, "ky_cd", "ofns_desc"),
        ]
    )


def zip_duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """ZIP codes listed more than once, with their variants."""
    return audits.zip_duplicates(_zips(spark, source_dir))


def coordinate_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points written in more than one way."""
    return audits.spelling_variants(_la(spark, source_dir), _nyc(spark, source_dir))


def missing_location_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows without usable coordinates per source and year."""
    return audits.missing_location_share(_la(spark, source_dir), _nyc(spark, source_dir))


def approx_distinct_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct places per source and year."""
    return audits.approx_distinct_points(_la(spark, source_dir), _nyc(spark, source_dir))


def approx_victim_age_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate victim age quartiles per western area."""
    return audits.victim_age_quartiles(_la(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten rows of the western feed, as they are."""
    return _la(spark, source_dir).limit(10)


def parse_report_datetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report and occurrence timestamps of the western feed."""
    from starmart.functions import mdy_timestamp

    return _la(spark, source_dir).select(
        "dr_no",
        mdy_timestamp("date_rptd").alias("reported_at"),
        mdy_timestamp("date_occ").alias("occurred_at"),
    )


def dedup_nyc_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per complaint number: the latest reported version."""
    from starmart.operators.upsert import latest_per_key
    from starmart.functions import mdy_date

    nyc = _nyc(spark, source_dir)
    rows = nyc.withColumn("reported_on", mdy_date("rpt_dt"))
    return latest_per_key(rows, ["cmplnt_num"], ["reported_on"]).select(*nyc.columns, "reported_on")


# ---- staging and loads ------------------------------------------------------
#
# These jobs write catalog tables.  ``database`` names an existing catalog
# database; without one, a new database is created in the session's shared
# checkpoint folder so that runs never collide.


def _database(spark, database):
    from starmart.plans.load import new_database
    from starmart.sources.tables import create_database

    if not database:
        return new_database(spark)
    # a named database is created where the catalog keeps managed tables
    create_database(spark, database)
    return database


def _stage_one(spark, source_dir, database, fmt):
    from starmart.plans.load import create_star, stage_lines
    from starmart.sources.delimited import staged

    db = _database(spark, database)
    create_star(spark, db)
    lines = _feed_lines(spark, source_dir)
    stage_lines(spark, lines, db, feeds=[fmt])
    return staged(lines, fmt)


def stage_la_crime(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Stage the western feed's delivered lines; return the staged rows with their origin."""
    from starmart.plans.feeds import LA_FEED

    return _stage_one(spark, source_dir, database, LA_FEED)


def stage_nyc_complaints(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Stage the eastern feed's delivered lines; return the staged rows with their origin."""
    from starmart.plans.feeds import NYC_FEED

    return _stage_one(spark, source_dir, database, NYC_FEED)


def stage_zip_places(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Stage the ZIP list's delivered lines; return the staged rows with their origin."""
    from starmart.plans.feeds import ZIP_FEED

    return _stage_one(spark, source_dir, database, ZIP_FEED)


def quarantine_feed_lines(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Stage every feed and return the lines set aside, with their reasons."""
    from starmart.plans.feeds import REJECTS_TABLE
    from starmart.plans.load import LOAD, create_star, stage_lines
    from starmart.sources.tables import read_table

    db = _database(spark, database)
    create_star(spark, db)
    stage_lines(spark, _feed_lines(spark, source_dir), db)
    return read_table(spark, db, REJECTS_TABLE).drop(LOAD)


def load_staging_tables(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Staging phase: parse every delivered line; rows written per staging table."""
    from starmart.plans.load import create_star, stage_lines

    db = _database(spark, database)
    create_star(spark, db)
    return stage_lines(spark, _feed_lines(spark, source_dir), db)


def create_star_tables(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Create the eleven tables (staging layouts from the feed tables' schemas) and describe them."""
    from starmart.plans.load import create_star
    from starmart.plans.schemas import ALL_TABLES, STAR_TABLES
    from starmart.sources.tables import describe_tables

    db = _database(spark, database)
    layouts = {}
    for table, source in (
        ("staging_la_crime", "la_crime_reports"),
        ("staging_nyc_crime", "nyc_complaints"),
        ("staging_us_cities", "zip_places"),
    ):
        schema = read_source(spark, source_dir, source).schema
        layouts[table] = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    create_star(spark, db, layouts)
    order = [*STAR_TABLES, *[t for t in ALL_TABLES if t not in STAR_TABLES]]
    return describe_tables(spark, db, order)


def load_star_drop(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Full reload from delivered lines: drop, create, stage, dimensions, fact; row counts."""
    from starmart.plans.load import load_star

    return load_star(spark, _feed_lines(spark, source_dir), _database(spark, database), mode="drop")


def load_star_from_folder(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Full reload from a folder of delivered files; lines staged and set aside per file."""
    from starmart.plans.load import load_folder

    return load_folder(spark, folder, _database(spark, database))


def daily_incremental_load(
    spark: SparkSession, source_dir: str, database: str | None = None, run_date=None
) -> DataFrame:
    """Daily run for ``run_date`` (default: the latest day any file arrived)."""
    from starmart.plans.load import daily_load

    lines = _feed_lines(spark, source_dir)
    if run_date is None:
        run_date = lines.agg(F.max(F.to_date("received_at"))).first()[0]
    return daily_load(spark, lines, _database(spark, database), run_date)


def merge_delivered_reports(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Upsert delivered western-feed lines into the current-reports table."""
    from starmart.plans.load import current_reports

    return current_reports(spark, _feed_lines(spark, source_dir), _database(spark, database))


def load_and_report(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """The report run: full reload, load check and the three period reports."""
    from starmart.plans.runs import load_and_report as run

    return run(spark, _feed_lines(spark, source_dir), _database(spark, database))


def explore_load_check(
    spark: SparkSession, source_dir: str, database: str | None = None, mode: str = "drop"
) -> DataFrame:
    """The exploration run: samples, a phase-by-phase reload, checks and drafts."""
    from starmart.plans.runs import explore_load_check as run

    return run(spark, _feed_lines(spark, source_dir), _database(spark, database), mode=mode)


def feed_sample_infer(spark: SparkSession, source_dir: str, feed: str = "la", n: int = 1000) -> DataFrame:
    """The first lines of a delivered feed with header names and guessed types."""
    from starmart.plans.runs import sample_feed

    # not spread over tasks first, so that the choice of files reaches the scan
    return sample_feed(spark, read_source(spark, source_dir, "feed_lines"), feed, n)


def nearest_zip_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every incident point with its nearest ZIP centroid and distance."""
    return audits.nearest_zip(_la(spark, source_dir), _nyc(spark, source_dir), _zips(spark, source_dir))


def hotspot_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent geocoded points of each city."""
    return audits.hotspot_points(_la(spark, source_dir), _nyc(spark, source_dir), 10)


def area_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly fact rows per city and area, with the change from the year before."""
    return reports.area_year_change(_fact_rows(spark, source_dir)[0])
