"""One fact row per delivered line of both cities, with suspects and victims described.

The star's own fact merges look-alike incidents; analysis of people needs every line
once, with its incident number.  ``incident_rows`` derives that row with labels only,
which is all that reports read.  ``load_incidents`` also writes it as a table next to
its dimensions, with the ids of their members.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import blank_to, int_or_null, mdy_date, mdy_or_fallback, year_text
from starmart.operators.keys import surrogate_key
from starmart.operators.lookups import lookup
from starmart.operators.upsert import latest_per_key
from starmart.plans.dimensions import GENDER_MEMBERS, NOT_AVAILABLE, UNKNOWN
from starmart.plans.facts import complaint_age_group, victim_age_group
from starmart.plans.load import append_members, next_id
from starmart.plans.schemas import LA_COLUMNS, NYC_COLUMNS
from starmart.session import checkpointed
from starmart.sources.tables import (
    create_table,
    create_tables,
    exists,
    merge_parts,
    note_of,
    read_table,
    switch_table,
    table_version,
    truncate_tables,
    write_partition,
    write_table,
)

INCIDENT_TABLE = "f_incidents"
INCIDENT_COLUMNS = [
    ("id", "bigint"),
    ("crime_location", "string"),
    ("rpt_date_of_crime", "date"),
    ("crime_code", "int"),
    ("crime_desc", "string"),
    ("suspect_race_id", "bigint"),
    ("suspect_race", "string"),
    ("suspect_age_id", "bigint"),
    ("suspect_age_group", "string"),
    ("vic_age_id", "bigint"),
    ("vic_age_group", "string"),
    ("vic_race_id", "bigint"),
    ("vic_race", "string"),
    ("area_or_boro", "string"),
    ("premis_desc", "string"),
    ("location_id", "bigint"),
    ("latitude", "string"),
    ("longitude", "string"),
    ("incident_no", "string"),
]
GENDER_COLUMNS = [
    ("suspect_gender_id", "bigint"),
    ("suspect_gender", "string"),
    ("vic_gender_id", "bigint"),
    ("vic_gender", "string"),
]
#: the fact of lines that are loaded one delivery at a time
LINES_TABLE = "f_incident_lines"
LINE_COLUMNS = [("file_name", "string"), ("line_no", "bigint")]
CURRENT_TABLE = "f_current_incidents"
TOTALS_TABLE = "incident_totals"
VERSIONS_TABLE, VERSION_LINES_TABLE = "incident_versions", "incident_version_lines"
#: what identifies an incident, and the order in which its lines count as newer
INCIDENT_KEY = ["crime_location", "incident_no"]
DELIVERY_ORDER = ["received_at", "file_name", "line_no"]
DELIVERY_COLUMNS = [("received_at", "timestamp_ntz"), ("file_name", "string"), ("line_no", "bigint")]
#: dimension tables of this fact and the columns that make a member
MEMBER_COLUMNS = {
    "d_incident_race": ["race"],
    "d_incident_age_group": ["age_group"],
    "d_incident_gender": ["gender", "gender_desc"],
    "d_incident_point": ["latitude", "longitude"],
}
GRAINS = ("day", "week", "month", "year")
ATTRIBUTES = (
    "crime_desc",
    "area_or_boro",
    "premis_desc",
    "suspect_race",
    "vic_race",
    "suspect_age_group",
    "vic_age_group",
    "suspect_gender",
    "vic_gender",
)


def _gender(text: str) -> Column:
    """``M`` or ``F`` as delivered, ``U`` for anything else."""
    known = [code for code, _ in GENDER_MEMBERS if code != "U"]
    return F.when(F.col(text).isin(*known), F.col(text)).otherwise(F.lit("U"))


def incident_rows(
    la: DataFrame, nyc: DataFrame, descent_codes: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Every staged line of both feeds with its labels; none is merged or repeated.

    ``descent_codes`` maps each ``descent_code`` to one ``descent_desc``.  The western feed
    does not describe suspects, so theirs are unknown.  ``also`` names columns that both feeds
    have and that are kept as they are.
    """
    described = lookup(
        la, descent_codes, [(F.col("vict_descent"), "descent_code")], {"descent_desc": "_vic_race"}
    )
    west = described.select(
        F.lit("LAX").alias("crime_location"),
        mdy_date("date_occ").alias("rpt_date_of_crime"),
        int_or_null("crm_cd").alias("crime_code"),
        F.col("crm_cd_desc").alias("crime_desc"),
        F.lit(UNKNOWN).alias("suspect_race"),
        F.lit(UNKNOWN).alias("suspect_age_group"),
        victim_age_group().alias("vic_age_group"),
        F.coalesce("_vic_race", F.lit(UNKNOWN)).alias("vic_race"),
        F.col("area_name").alias("area_or_boro"),
        "premis_desc",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("dr_no").alias("incident_no"),
        F.lit("U").alias("suspect_gender"),
        _gender("vict_sex").alias("vic_gender"),
        *also,
    )
    east = nyc.select(
        F.lit("NYC").alias("crime_location"),
        mdy_or_fallback("cmplnt_fr_dt", "rpt_dt").alias("rpt_date_of_crime"),
        F.col("pd_cd").alias("crime_code"),
        F.col("pd_desc").alias("crime_desc"),
        blank_to("susp_race", NOT_AVAILABLE).alias("suspect_race"),
        complaint_age_group("susp_age_group").alias("suspect_age_group"),
        complaint_age_group("vic_age_group").alias("vic_age_group"),
        blank_to("vic_race", NOT_AVAILABLE).alias("vic_race"),
        F.col("boro_nm").alias("area_or_boro"),
        F.col("prem_typ_desc").alias("premis_desc"),
        "latitude",
        "longitude",
        F.col("cmplnt_num").cast("string").alias("incident_no"),
        _gender("susp_sex").alias("suspect_gender"),
        _gender("vic_sex").alias("vic_gender"),
        *also,
    )
    return west.unionByName(east)


# ---- the stored fact --------------------------------------------------------


def _members(spark: SparkSession, rows: DataFrame) -> dict[str, DataFrame]:
    def of_both(suspect: str, victim: str, name: str) -> DataFrame:
        both = rows.select(F.explode(F.array(suspect, victim)).alias(name))
        return both.where(F.col(name).isNotNull()).distinct()

    some_point = F.col("latitude").isNotNull() | F.col("longitude").isNotNull()
    return {
        "d_incident_race": of_both("suspect_race", "vic_race", "race"),
        "d_incident_age_group": of_both("suspect_age_group", "vic_age_group", "age_group"),
        "d_incident_gender": spark.createDataFrame(GENDER_MEMBERS, "gender string, gender_desc string"),
        "d_incident_point": rows.where(some_point).select("latitude", "longitude").distinct(),
    }


def with_member_ids(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add the id of the member behind each label; NULL where the label is NULL."""
    for table, label, roles in (
        ("d_incident_race", "race", {"suspect_race": "suspect_race_id", "vic_race": "vic_race_id"}),
        ("d_incident_age_group", "age_group", {"suspect_age_group": "suspect_age_id", "vic_age_group": "vic_age_id"}),
        ("d_incident_gender", "gender", {"suspect_gender": "suspect_gender_id", "vic_gender": "vic_gender_id"}),
    ):
        for role, id_name in roles.items():
            rows = lookup(rows, dims[table], [(F.col(role), label)], {"id": id_name})
    # as one value, a point with a missing part still equals itself
    point = F.struct("latitude", "longitude")
    given = F.when(F.col("latitude").isNotNull() | F.col("longitude").isNotNull(), point)
    points = dims["d_incident_point"].select("id", point.alias("point"))
    return lookup(rows, points, [(given, "point")], {"id": "location_id"})


def _member_layouts() -> dict[str, list[tuple[str, str]]]:
    return {t: [("id", "bigint"), *[(c, "string") for c in cs]] for t, cs in MEMBER_COLUMNS.items()}


def load_incidents(spark: SparkSession, rows: DataFrame, database: str) -> DataFrame:
    """Replace the stored incident fact by ``rows``, its dimensions first; return the table."""
    columns = [*INCIDENT_COLUMNS, *GENDER_COLUMNS]
    create_tables(spark, database, {**_member_layouts(), INCIDENT_TABLE: columns})
    # its ids would name other members of the new dimensions
    truncate_tables(spark, database, [INCIDENT_TABLE])
    for table, members in _members(spark, rows).items():
        names = MEMBER_COLUMNS[table]
        write_table(surrogate_key(members, names).select("id", *names), database, table)
    stored = {table: read_table(spark, database, table) for table in MEMBER_COLUMNS}
    # written once, so ids need only be unique and no sort of the fact is spent on them
    fact = with_member_ids(rows, stored).withColumn("id", F.monotonically_increasing_id())
    write_table(fact.select(*[name for name, _ in columns]), database, INCIDENT_TABLE)
    return read_table(spark, database, INCIDENT_TABLE)


def append_incident_lines(
    spark: SparkSession, la: DataFrame, nyc: DataFrame, descent_codes: DataFrame, database: str, load_id: str
) -> None:
    """Add the staged lines of one load to the fact with one row per line, each with its origin.

    ``la`` and ``nyc`` have their ``file_name`` and ``line_no``.  Unseen dimension members
    are added first.  The load's rows are a partition, which a repeated run replaces.
    """
    columns = [*INCIDENT_COLUMNS, *GENDER_COLUMNS, *LINE_COLUMNS]
    create_tables(spark, database, _member_layouts())
    create_table(spark, database, LINES_TABLE, columns, partition="load_id")
    rows = checkpointed(incident_rows(la, nyc, descent_codes, also=[name for name, _ in LINE_COLUMNS]))
    for table, members in _members(spark, rows).items():
        append_members(spark, database, table, members, MEMBER_COLUMNS[table])
    stored = {table: read_table(spark, database, table) for table in MEMBER_COLUMNS}
    first = next_id(read_table(spark, database, LINES_TABLE).where(F.col("load_id") != load_id))
    fact = with_member_ids(rows, stored).withColumn("id", F.monotonically_increasing_id() + F.lit(first))
    write_partition(fact.select(*[name for name, _ in columns]), database, LINES_TABLE, "load_id", load_id)


# ---- the current version of each incident -----------------------------------


def merge_incidents(
    spark: SparkSession, la: DataFrame, nyc: DataFrame, descent_codes: DataFrame, database: str
) -> DataFrame:
    """Merge staged lines into the stored fact that holds one current row per incident.

    ``la`` and ``nyc`` are staged lines with their ``file_name``, ``line_no`` and
    ``received_at``.  The line received last describes an incident, then the one of the greater
    file name and line number; lines without an incident number are skipped.  So deliveries can
    come in any order, and merging one again leaves the table untouched.  Incidents and
    dimension members keep their ids; unseen members are added before the fact names them.
    Readers see the merged rows all at once, and a merge that fails changes nothing for them.
    Only the parts of the table that changed incidents belong to are rewritten.
    """
    columns = [*INCIDENT_COLUMNS, *GENDER_COLUMNS, *DELIVERY_COLUMNS]
    names = [name for name, _ in columns]
    create_tables(spark, database, _member_layouts())
    if not exists(spark, database, CURRENT_TABLE):
        layout = ", ".join(f"{name} {kind}" for name, kind in columns)
        merge_parts(spark.createDataFrame([], layout), database, CURRENT_TABLE, INCIDENT_KEY, DataFrame.unionByName)
    rows = incident_rows(la, nyc, descent_codes, also=DELIVERY_ORDER).where(F.col("incident_no").isNotNull())
    latest = latest_per_key(rows, INCIDENT_KEY, DELIVERY_ORDER)
    current = read_table(spark, database, CURRENT_TABLE)
    held = current.select("id", *INCIDENT_KEY, F.struct(*DELIVERY_ORDER).alias("held"))
    newer = F.col("held").isNull() | (F.struct(*DELIVERY_ORDER) > F.col("held"))
    changed = checkpointed(latest.join(held, INCIDENT_KEY, "left").where(newer).drop("held"))
    if changed.isEmpty():
        return current
    for table, members in _members(spark, changed).items():
        append_members(spark, database, table, members, MEMBER_COLUMNS[table])
    stored = {table: read_table(spark, database, table) for table in MEMBER_COLUMNS}
    new_id = F.monotonically_increasing_id() + F.lit(next_id(current))
    found = with_member_ids(changed.withColumnRenamed("id", "held_id"), stored)
    found = found.withColumn("id", F.coalesce("held_id", new_id))

    def replaced(held: DataFrame, new: DataFrame) -> DataFrame:
        return held.join(changed.select(*INCIDENT_KEY), INCIDENT_KEY, "left_anti").unionByName(new)

    return merge_parts(found.select(*names), database, CURRENT_TABLE, INCIDENT_KEY, replaced)


# ---- daily totals of the current incidents ----------------------------------


def daily_totals(fact: DataFrame, attributes: Sequence[str] | None = None) -> DataFrame:
    """Incidents per city, day and value of each attribute."""
    values = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes or ATTRIBUTES]
    return (
        fact.select("crime_location", F.col("rpt_date_of_crime").alias("day"), F.inline(F.array(*values)))
        .groupBy("crime_location", "day", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def refresh_totals(
    spark: SparkSession, la: DataFrame, nyc: DataFrame, descent_codes: DataFrame, database: str
) -> DataFrame:
    """Merge staged lines into the current incidents and bring their stored daily totals up to date.

    Only incidents that the merge changed are counted: they leave the groups of their earlier
    row and join those of their new one, and groups that become empty go.  The totals carry the
    version of the fact they belong to.  If a run stopped between the two tables, the next one
    counts the whole fact again.
    """
    known = exists(spark, database, TOTALS_TABLE)
    before = table_version(spark, database, CURRENT_TABLE) if known else None
    # the merge writes changed parts to their other place, so these rows stay readable
    earlier = read_table(spark, database, CURRENT_TABLE) if before else None
    fact = merge_incidents(spark, la, nyc, descent_codes, database)
    after = table_version(spark, database, CURRENT_TABLE)
    counted = note_of(spark, database, TOTALS_TABLE) if known else None
    if counted == after:
        return read_table(spark, database, TOTALS_TABLE)
    if earlier is None or counted != before:
        return switch_table(daily_totals(fact), database, TOTALS_TABLE, note=after)
    order = F.struct(*DELIVERY_ORDER).alias("order")
    new, old = (rows.select(*INCIDENT_KEY, order) for rows in (fact, earlier))
    changed = checkpointed(new.exceptAll(old).select(*INCIDENT_KEY))
    joined, left = (daily_totals(rows.join(changed, INCIDENT_KEY, "left_semi")) for rows in (fact, earlier))
    stored = read_table(spark, database, TOTALS_TABLE)
    totals = (
        stored.unionByName(joined)
        .unionByName(left.withColumn("total", -F.col("total")))
        .groupBy("crime_location", "day", "attribute", "value")
        .agg(F.sum("total").alias("total"))
        .where("total > 0")
    )
    return switch_table(totals, database, TOTALS_TABLE, note=after)


# ---- all versions of each incident ------------------------------------------


def _described_lines(la: DataFrame, nyc: DataFrame, descent_codes: DataFrame) -> DataFrame:
    """The lines of numbered incidents with their labels, and ``fields``, their text as delivered."""

    def with_fields(rows: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
        return rows.withColumn("fields", F.array(*[F.col(name).cast("string") for name, _ in columns]))

    west, east = with_fields(la, LA_COLUMNS), with_fields(nyc, NYC_COLUMNS)
    rows = incident_rows(west, east, descent_codes, also=[*DELIVERY_ORDER, "fields"])
    return rows.where(F.col("incident_no").isNotNull()).drop("suspect_gender", "vic_gender")


def incident_versions(lines: DataFrame) -> DataFrame:
    """The versions of each incident, from its lines with their ``fields`` and arrival."""
    arrival = [*INCIDENT_KEY, "received_at"]
    own = Window.partitionBy(*INCIDENT_KEY).orderBy("received_at")
    names = {"LAX": LA_COLUMNS, "NYC": NYC_COLUMNS}
    listed = reduce(
        lambda column, city: column.when(F.col("crime_location") == city, F.array(*[F.lit(n) for n, _ in names[city]])),
        names,
        F,
    )
    differing = F.filter(
        F.zip_with(listed, F.zip_with("fields", "_before", lambda a, b: ~a.eqNullSafe(b)), lambda name, new: F.when(new, name)),
        lambda name: name.isNotNull(),
    )
    opening = (
        latest_per_key(lines, arrival, ["file_name", "line_no"])
        .withColumn("_before", F.lag("fields").over(own))
        .withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(differing))
        .where(F.col("_before").isNull() | (F.size("changed") > 0))
    )
    labels = [name for name, kind in INCIDENT_COLUMNS if not name.endswith("id") and name not in INCIDENT_KEY]
    return opening.select(
        *INCIDENT_KEY,
        F.row_number().over(own).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(own).alias("valid_to"),
        "changed",
        *labels,
    )


def merge_versions(
    spark: SparkSession, la: DataFrame, nyc: DataFrame, descent_codes: DataFrame, database: str
) -> DataFrame:
    """Merge staged lines into the stored history of incidents; return all versions.

    The lines are kept beside the versions, as one that arrives late can fall between two
    others.  Only incidents with lines that were not merged before get new versions.
    """
    rows = _described_lines(la, nyc, descent_codes).distinct()
    if not exists(spark, database, VERSION_LINES_TABLE):
        rows = checkpointed(rows)
        found = switch_table(incident_versions(rows), database, VERSIONS_TABLE)
        switch_table(rows, database, VERSION_LINES_TABLE)
        return found
    held = read_table(spark, database, VERSION_LINES_TABLE)
    place = ["file_name", "line_no"]
    # the versions are written first, so a merge that stops between the two is repeated
    touched = checkpointed(rows.join(held.select(*place), place, "left_anti"))
    versions = read_table(spark, database, VERSIONS_TABLE)
    if touched.isEmpty():
        return versions
    keys = touched.select(*INCIDENT_KEY).distinct()
    lines = held.unionByName(touched)
    again = incident_versions(lines.join(keys, INCIDENT_KEY, "left_semi"))
    found = switch_table(versions.join(keys, INCIDENT_KEY, "left_anti").unionByName(again), database, VERSIONS_TABLE)
    switch_table(lines, database, VERSION_LINES_TABLE)
    return found


# ---- reports ----------------------------------------------------------------


def trend_by_grain(
    fact: DataFrame, grains: Sequence[str] = GRAINS, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Fact rows per city, period and value of each attribute, for each grain.

    Weeks start on Monday.  Rows are first counted by day; the longer periods add up
    those counts, so the fact is read and expanded once whatever the number of grains.
    """
    if unknown := set(grains) - set(GRAINS):
        raise ValueError(f"grains must be among {GRAINS}, not {sorted(unknown)}")
    daily = daily_totals(fact, attributes)
    day = F.col("day")
    periods = [
        F.struct(F.lit(g).alias("grain"), (day if g == "day" else F.trunc(day, g)).alias("period_start"))
        for g in grains
    ]
    return (
        daily.select("crime_location", "attribute", "value", "total", F.inline(F.array(*periods)))
        .groupBy("crime_location", "grain", "period_start", "attribute", "value")
        .agg(F.sum("total").alias("total"))
    )


def suspect_victim_matrix(fact: DataFrame) -> DataFrame:
    """Fact rows per city, year and pair of suspect and victim labels, with their share.

    The pairs are of races, age groups and genders; a share is of all rows of the city
    and year, unknown and missing labels included.
    """
    pairs = [
        F.struct(F.lit(name).alias("attribute"), F.col(suspect).alias("suspect"), F.col(victim).alias("victim"))
        for name, suspect, victim in (
            ("race", "suspect_race", "vic_race"),
            ("age_group", "suspect_age_group", "vic_age_group"),
            ("gender", "suspect_gender", "vic_gender"),
        )
    ]
    counted = (
        fact.select("crime_location", year_text("rpt_date_of_crime").alias("year"), F.inline(F.array(*pairs)))
        .groupBy("crime_location", "year", "attribute", "suspect", "victim")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    # the window holds label pairs, not fact rows
    whole = F.sum("total").over(Window.partitionBy("crime_location", "year", "attribute"))
    return counted.withColumn("share", F.col("total") / whole)
