"""Loading the incident star into catalog tables.

A load runs in phases, each a set of Spark jobs that read what the previous phase wrote,
so text is parsed once and every dimension id is fixed before the fact looks it up:

1. reset: a full load first drops or empties what is there, the fact before its dimensions;
2. staging: parse delivered lines into the three staging tables and set malformed lines
   aside in ``staging_rejects``, as one partition of each table per load;
3. dimensions: build the seven dimensions from staging, or add the members they lack;
4. facts: look staged rows up in the stored dimensions and write the fact.

Every load records its files and then each phase before it starts (``journal``).  All phases
can be repeated: a partition is replaced, and members and facts are only added if they are
not there yet.  So a load that stopped anywhere is finished by the next one, whatever its
kind, before that does its own work.

An appended delivery leaves the star as one full load of all files would, apart from ids.
Mostly its facts are new rows.  Where it brings members that earlier facts should refer to,
the fact is built again from all staged rows.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import surrogate_key
from starmart.operators.lookups import DEFAULT_MAX_BROADCAST_ROWS, lines_of_files
from starmart.plans import dimensions, facts
from starmart.plans.dimensions import ID_ORDER
from starmart.plans.feeds import (
    FEEDS,
    REJECTS_COLUMNS,
    REJECTS_TABLE,
    STAGING_OF_FEED,
)
from starmart.plans.journal import (
    FINISHED,
    PHASES,
    Load,
    enter,
    planned_files,
    start,
    stopped_load,
)
from starmart.plans.reports import source_counts
from starmart.plans.schemas import (
    ALL_TABLES,
    DIMENSION_COLUMNS,
    DIMENSION_TABLES,
    FACT_TABLE,
    STAGING_TABLES,
    STAR_TABLES,
    table_columns,
)
from starmart.session import checkpoint_dir, checkpointed, small_enough
from starmart.sources.delimited import classify, feed_of
from starmart.sources.files import delivered_lines
from starmart.sources.tables import (
    create_database,
    create_table,
    drop_tables,
    exists,
    merge_parts,
    read_table,
    row_counts,
    truncate_tables,
    write_partition,
    write_table,
)

MODES = ("drop", "truncate", "append")
#: the column by which staging tables are partitioned, and its value for rows that belong to no single load
LOAD, WHOLE = "load_id", "whole"
LOADED_FILES_TABLE = "loaded_files"
LOADED_FILES_COLUMNS = [
    ("file_name", "string"),
    ("received_at", "timestamp_ntz"),
    ("staged_rows", "bigint"),
]


def new_database(spark: SparkSession, prefix: str = "starmart") -> str:
    """Create a uniquely named database in the session's shared checkpoint folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    create_database(spark, name, f"{checkpoint_dir(spark).rstrip('/')}/{name}.db")
    return name


def table_specs() -> dict[str, list[tuple[str, str]]]:
    """Column layouts of the eleven staging and star tables."""
    return {name: table_columns(name) for name in ALL_TABLES}


def create_star(
    spark: SparkSession, database: str, staging_columns: dict | None = None
) -> dict[str, bool]:
    """Create every missing table, the rejects and loaded-files lists included.

    ``staging_columns`` can give the staging layouts, for example read from
    the schema of an existing feed table; the built-in layouts are the default.
    """
    specs = table_specs()
    specs.update(staging_columns or {})
    specs.update({REJECTS_TABLE: REJECTS_COLUMNS, LOADED_FILES_TABLE: LOADED_FILES_COLUMNS})
    for name in specs:
        if exists(spark, database, name):
            # another session, such as a stream's, can have written it
            spark.catalog.refreshTable(f"`{database}`.`{name}`")
    return {
        name: create_table(spark, database, name, columns, partition=None if name in STAR_TABLES else LOAD)
        for name, columns in specs.items()
    }


def _reset_order() -> list[str]:
    # the fact goes first so that it never outlives its dimensions
    return [FACT_TABLE, *DIMENSION_TABLES, *STAGING_TABLES, REJECTS_TABLE, LOADED_FILES_TABLE]


# ---- phase 1: staging -------------------------------------------------------


def parse_feeds(lines: DataFrame, feeds=FEEDS) -> dict[str, DataFrame]:
    """The classified lines of each feed, persisted so that later steps do not parse again."""
    return {fmt.feed: classify(lines, fmt).persist() for fmt in feeds}


def stage_lines(
    spark: SparkSession, lines: DataFrame, database: str, load_id: str | None = None, feeds=FEEDS
) -> DataFrame:
    """Parse lines into the staging tables and the rejects; return rows written per table.

    With ``load_id`` they become that load's partition, which a repeated run replaces.
    Without, they replace all earlier rows of the feeds.
    """
    names, rejects, parsed = [STAGING_OF_FEED[fmt.feed] for fmt in feeds], [], parse_feeds(lines, feeds)
    for fmt in feeds:
        # parsed once; both the staged rows and the set-aside lines come from it
        rows = parsed[fmt.feed]
        good = rows.where(F.col("reason").isNull()).select(*[n for n, _ in fmt.columns])
        _write_staged(good, database, STAGING_OF_FEED[fmt.feed], load_id)
        rejects.append(
            rows.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", F.lit(fmt.feed).alias("feed"), "reason", "line"
            )
        )
    rejects = reduce(DataFrame.unionByName, rejects)
    if not load_id and len(feeds) < len(FEEDS):
        # only the staged feeds' rejects are replaced
        staged = F.col("feed").isin(*[fmt.feed for fmt in feeds])
        others = read_table(spark, database, REJECTS_TABLE).where(~staged).drop(LOAD)
        rejects = rejects.unionByName(checkpointed(others))
    _write_staged(rejects, database, REJECTS_TABLE, load_id)
    for rows in parsed.values():
        rows.unpersist()
    own = F.col(LOAD) == (load_id or WHOLE)
    return reduce(
        DataFrame.unionByName,
        [read_table(spark, database, n).where(own).agg(F.count(F.lit(1)).alias("total")).withColumn("table_nm", F.lit(n)) for n in names],
    )


def _write_staged(rows: DataFrame, database: str, table: str, load_id: str | None = None) -> None:
    if load_id:
        write_partition(rows, database, table, LOAD, load_id)
    else:
        write_table(rows.withColumn(LOAD, F.lit(WHOLE)), database, table)


def staged_tables(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, database, "staging_la_crime"),
        read_table(spark, database, "staging_nyc_crime"),
        read_table(spark, database, "staging_us_cities"),
    )


# ---- phase 2: dimensions ----------------------------------------------------


def _dimension_columns(name: str) -> list[str]:
    return ["id", *[c for c, _ in DIMENSION_COLUMNS[name]]]


def load_dimensions(spark: SparkSession, database: str) -> DataFrame:
    """Build the seven dimensions from staging and write them; rows per dimension.

    The fact is emptied first: its ids would name other members of the new dimensions.
    """
    truncate_tables(spark, database, [FACT_TABLE])
    la, nyc, zips = staged_tables(spark, database)
    built = dimensions.build_dimensions(spark, la, nyc, zips)
    for name in DIMENSION_TABLES:
        write_table(built[name].select(*_dimension_columns(name)), database, name, overwrite=True)
    return row_counts(spark, database, DIMENSION_TABLES)


def stored_dimensions(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, database, name) for name in DIMENSION_TABLES}


def append_members(
    spark: SparkSession, database: str, table: str, members: DataFrame, names: list[str], order: list | None = None
) -> None:
    """Add the members that a stored dimension lacks, numbered after its greatest id."""
    current = read_table(spark, database, table)
    if current.isEmpty():
        unseen = members
    else:
        same = reduce(and_, [members[c].eqNullSafe(current[c]) for c in names])
        unseen = members.join(current, same, "left_anti")
    keyed = surrogate_key(unseen, order or names, start=next_id(current))
    write_table(keyed.select("id", *names), database, table, overwrite=False)


def append_dimensions(spark: SparkSession, database: str, la: DataFrame, nyc: DataFrame, zips: DataFrame) -> None:
    """Add members not seen before, numbered after the current maximum id."""
    members = dimensions.build_members(spark, la, nyc, zips)
    for name in DIMENSION_TABLES:
        names = [c for c, _ in DIMENSION_COLUMNS[name]]
        append_members(spark, database, name, members[name], names, ID_ORDER[name])


# ---- phase 3: fact ----------------------------------------------------------


def build_fact_rows(la: DataFrame, nyc: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    race, age, coords = dims["d_race_type"], dims["d_age_group"], dims["d_coordinates"]
    return facts.fact_la(la, race, age, coords).unionByName(facts.fact_nyc(nyc, race, age, coords))


def load_fact(spark: SparkSession, database: str) -> DataFrame:
    """Build the fact from staging and the stored dimensions and write it last."""
    la, nyc, _zips = staged_tables(spark, database)
    rows = build_fact_rows(la, nyc, stored_dimensions(spark, database))
    keyed = surrogate_key(rows, facts.FACT_NAMES)
    write_table(keyed.select("id", *facts.FACT_NAMES), database, FACT_TABLE, overwrite=True)
    return source_counts(read_table(spark, database, FACT_TABLE))


def unseen_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rows`` that ``stored`` does not have; both hold distinct rows of equal columns.

    The delivery is looked for in the stored table, not the other way round: a small one is
    sent to the stored rows, of which none are shuffled then.
    """
    same = reduce(and_, [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in rows.columns])
    few = small_enough(rows, DEFAULT_MAX_BROADCAST_ROWS)
    known = stored.alias("s").join((F.broadcast(rows) if few else rows).alias("n"), same, "left_semi")
    return rows.exceptAll(known)


def earlier_facts_change(
    la: DataFrame, nyc: DataFrame, dims: dict[str, DataFrame], first_ids: dict[str, int]
) -> bool:
    """Whether a member with a new id belongs to a fact of the staged rows ``la`` or ``nyc``.

    ``first_ids`` has each dimension's first new id.  Only the columns that facts are looked
    up by are read, and the search ends at the first hit.
    """

    def added(table: str) -> DataFrame:
        return dims[table].where(F.col("id") >= first_ids[table])

    race, age, coords = added("d_race_type"), added("d_age_group"), added("d_coordinates")
    # a known age group keeps its lowest id
    known_groups = dims["d_age_group"].where(F.col("id") < first_ids["d_age_group"]).select("age_group").distinct()
    groups = age.select("age_group").distinct().join(known_groups, "age_group", "left_anti")
    asked = [
        (la, race, F.col("vict_descent") == F.substring("race", 1, 1)),
        (nyc, race, F.col("vic_race") == F.col("race")),
        (la, age, dimensions.victim_age() == F.col("age")),
        (nyc.select("susp_age_group", F.col("vic_age_group")), groups, F.col("susp_age_group") == F.col("age_group")),
        (nyc, groups, F.col("vic_age_group") == F.col("age_group")),
        (la, coords.select("latitude", "longitude"), (F.col("lat") == F.col("latitude")) & (F.col("lon") == F.col("longitude"))),
        (nyc.select(F.col("lat_lon").alias("point")), coords, F.col("point") == F.col("lat_lon")),
    ]
    return any(not rows.join(members, match, "left_semi").isEmpty() for rows, members, match in asked if not members.isEmpty())


def append_fact(spark: SparkSession, database: str, load: Load) -> None:
    """Bring the fact up to date with the rows that ``load`` staged and the members it added."""
    dims, own = stored_dimensions(spark, database), F.col(LOAD) == load.load_id
    la, nyc, _ = staged_tables(spark, database)
    if earlier_facts_change(la.where(~own), nyc.where(~own), dims, load.first_ids):
        load_fact(spark, database)
        return
    stored = read_table(spark, database, FACT_TABLE)
    rows = checkpointed(build_fact_rows(la.where(own), nyc.where(own), dims))
    keyed = surrogate_key(unseen_rows(rows, stored.select(rows.columns)), facts.FACT_NAMES, start=next_id(stored))
    write_table(keyed.select("id", *facts.FACT_NAMES), database, FACT_TABLE, overwrite=False)


# ---- whole loads ------------------------------------------------------------


def next_id(table: DataFrame) -> int:
    """The id after the table's greatest."""
    top = table.agg(F.max("id")).first()[0]
    return 0 if top is None else top + 1


def record_files(spark: SparkSession, lines: DataFrame, database: str, load_id: str) -> None:
    """Record the files of ``lines`` as loaded, with their staged rows."""
    received = F.min("received_at") if "received_at" in lines.columns else F.lit(None).cast("timestamp_ntz")
    delivered = lines.groupBy("file_name").agg(
        received.alias("received_at"), F.count(F.when(F.col("line_no") > 1, 1)).alias("rows")
    )
    rejects = read_table(spark, database, REJECTS_TABLE).where(F.col(LOAD) == load_id)
    rejected = rejects.groupBy("file_name").agg(F.count("*").alias("rejected"))
    staged = (F.col("rows") - F.coalesce("rejected", F.lit(0))).alias("staged_rows")
    files = delivered.join(rejected, "file_name", "left").select("file_name", "received_at", staged)
    write_partition(files, database, LOADED_FILES_TABLE, LOAD, load_id)


def _run_phases(spark: SparkSession, lines: DataFrame, database: str, load: Load) -> None:
    """Run the load from the phase it is in to its end."""
    for phase in PHASES[PHASES.index(load.phase) :]:
        if phase == "dimensions" and load.mode == "append" and not load.first_ids:
            # as they were before this load added any, however often the phase is repeated
            first_ids = {name: next_id(read_table(spark, database, name)) for name in DIMENSION_TABLES}
            load = enter(spark, database, load, phase, first_ids=first_ids)
        elif phase != load.phase:
            load = enter(spark, database, load, phase)
        if phase == "reset":
            reset = drop_tables if load.mode == "drop" else truncate_tables
            reset(spark, database, _reset_order())
        elif phase == "staging":
            create_star(spark, database)
            stage_lines(spark, lines, database, load.load_id)
        elif load.mode == "append":
            if phase == "dimensions":
                own = F.col(LOAD) == load.load_id
                append_dimensions(spark, database, *(rows.where(own) for rows in staged_tables(spark, database)))
            else:
                append_fact(spark, database, load)
        else:
            (load_dimensions if phase == "dimensions" else load_fact)(spark, database)
    record_files(spark, lines, database, load.load_id)
    enter(spark, database, load, FINISHED)


def finish_stopped_load(spark: SparkSession, lines: DataFrame, database: str) -> bool:
    """Finish the latest load if it stopped part-way; whether there was one to finish.

    ``lines`` must hold the files that it was to load, and can hold others.
    """
    load = stopped_load(spark, database)
    if not load:
        return False
    files = planned_files(spark, database, load)
    missing = files.join(lines.select("file_name").distinct(), "file_name", "left_anti").take(3)
    if missing:
        raise RuntimeError(
            f"a load of {database} stopped in phase {load.phase}; pass lines that include its files, among them"
            f" {', '.join(row.file_name for row in missing)}"
        )
    _run_phases(spark, lines_of_files(lines, files), database, load)
    return True


def load_star(spark: SparkSession, lines: DataFrame, database: str, mode: str = "drop") -> DataFrame:
    """Load delivered lines into the star; return ``(total, table_nm)`` per star table.

    The modes ``drop`` and ``truncate`` replace all that is there, so also what a stopped
    load left; ``append`` finishes such a load first, see ``append_delivery``.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "append":
        return append_delivery(spark, lines, database)
    load = start(spark, database, lines.select("file_name").distinct(), mode, "reset")
    _run_phases(spark, lines, database, load)
    return row_counts(spark, database, STAR_TABLES)


def load_folder(spark: SparkSession, folder: str, database: str, mode: str = "drop") -> DataFrame:
    """Load the files below ``folder`` into the star and account for every line.

    Files lie at ``landing/<feed>/...`` below the folder.  Returns ``(file_name, feed,
    data_lines, staged_rows, rejected_rows)`` for each file that the star holds.
    """
    load_star(spark, delivered_lines(spark, folder), database, mode)
    return file_counts(spark, database)


def file_counts(spark: SparkSession, database: str) -> DataFrame:
    """Per loaded file: ``file_name, feed, data_lines, staged_rows, rejected_rows``."""
    rejected = read_table(spark, database, REJECTS_TABLE).groupBy("file_name").agg(F.count("*").alias("rejected"))
    rejected_rows = F.coalesce("rejected", F.lit(0))
    return read_table(spark, database, LOADED_FILES_TABLE).join(rejected, "file_name", "left").select(
        "file_name",
        feed_of().alias("feed"),
        (F.col("staged_rows") + rejected_rows).alias("data_lines"),
        "staged_rows",
        rejected_rows.alias("rejected_rows"),
    )


def append_delivery(
    spark: SparkSession, lines: DataFrame, database: str, all_lines: DataFrame | None = None, load_id: str | None = None
) -> DataFrame:
    """Add the files of ``lines`` that are not loaded yet to the star, without a reset.

    A load that stopped part-way is finished first; ``all_lines`` (by default ``lines``) must
    hold its files.  Rows per star table are returned.
    """
    create_star(spark, database)
    finish_stopped_load(spark, lines if all_lines is None else all_lines, database)
    done = read_table(spark, database, LOADED_FILES_TABLE).select("file_name")
    # stored apart, as the list of loaded files changes at the end
    files = checkpointed(lines.select("file_name").distinct().join(done, "file_name", "left_anti"))
    if not files.isEmpty():
        load = start(spark, database, files, "append", "staging", load_id)
        _run_phases(spark, lines_of_files(lines, files), database, load)
    return row_counts(spark, database, STAR_TABLES)


def restart_load(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Recover from a stopped load: discard what it left and load cleanly again."""
    return load_star(spark, lines, database, mode="drop")


def files_received(lines: DataFrame, first_day, last_day, feeds=("la", "nyc")) -> DataFrame:
    """Names and arrival times of files of ``feeds`` received within the given days."""
    feed = F.regexp_extract("file_name", r"^landing/([^/]+)/", 1)
    day = F.to_date("received_at")
    return (
        lines.where(feed.isin(*feeds) & day.between(F.lit(first_day), F.lit(last_day)))
        .groupBy("file_name")
        .agg(F.min("received_at").alias("received_at"))
    )


def daily_load(spark: SparkSession, lines: DataFrame, database: str, run_date) -> DataFrame:
    """Load files received on ``run_date`` and the day before, skipping loaded files.

    Returns one row per file loaded by this run: ``file_name, received_at,
    staged_rows``.  A second run for the same day loads nothing.
    """
    day, load_id = F.lit(run_date).cast("date"), uuid.uuid4().hex
    window = checkpointed(files_received(lines, F.date_sub(day, 1), day))
    append_delivery(spark, lines_of_files(lines, window), database, all_lines=lines, load_id=load_id)
    loaded = read_table(spark, database, LOADED_FILES_TABLE).where(F.col(LOAD) == load_id)
    return loaded.select("file_name", "received_at", "staged_rows")


def phase_counts(spark: SparkSession, database: str) -> DataFrame:
    """``(phase, table_nm, total)``: every staging and star table with its rows and the phase that fills it."""
    phase = F.when(F.col("table_nm").isin(*STAGING_TABLES), "staging").when(F.col("table_nm") == FACT_TABLE, "facts")
    return row_counts(spark, database, ALL_TABLES).select(phase.otherwise("dimensions").alias("phase"), "table_nm", "total")


def current_reports(spark: SparkSession, lines: DataFrame, database: str, table: str = "current_reports") -> DataFrame:
    """Upsert delivered western-feed lines into a table keyed by report number.

    A line received later wins, then one from a greater file name, then a
    greater line number.  Readers get the merged rows all at once, and keep the
    earlier ones if the merge fails.  Only the parts of the table that the lines
    belong to are rewritten.
    """
    from starmart.operators.upsert import latest_per_key, upsert
    from starmart.plans.feeds import LA_FEED
    from starmart.plans.schemas import LA_COLUMNS

    order = ["received_at", "file_name", "line_no"]
    delta = classify(lines, LA_FEED).where(F.col("reason").isNull()).select(*[n for n, _ in LA_COLUMNS], *order)
    latest = checkpointed(latest_per_key(delta, ["dr_no"], order))
    return merge_parts(latest, database, table, ["dr_no"], lambda held, new: upsert(held, new, ["dr_no"], order))


def _forget_stopped_load(spark: SparkSession, database: str) -> None:
    """After a reset by hand there is nothing left to finish."""
    if load := stopped_load(spark, database):
        enter(spark, database, load, FINISHED)


def truncate_star(spark: SparkSession, database: str) -> DataFrame:
    """Empty the staging and star tables that exist; ``(total, table_nm)`` afterwards."""
    existing = truncate_tables(spark, database, _reset_order())
    _forget_stopped_load(spark, database)
    order = [t for t in ALL_TABLES if t in existing]
    if not order:
        return spark.createDataFrame([], "total bigint, table_nm string")
    return row_counts(spark, database, order)


def drop_star(spark: SparkSession, database: str) -> DataFrame:
    """Drop the staging and star tables that exist; ``(table_nm, existed)`` per table."""
    existed = drop_tables(spark, database, _reset_order()[: len(ALL_TABLES)])
    drop_tables(spark, database, [REJECTS_TABLE, LOADED_FILES_TABLE])
    _forget_stopped_load(spark, database)
    rows = [(name, existed[name]) for name in ALL_TABLES]
    return spark.createDataFrame(rows, "table_nm string, existed boolean")


def stage_feed_tables(spark: SparkSession, database: str, la: DataFrame, nyc: DataFrame, zips: DataFrame) -> None:
    """Write already typed feed rows into the staging tables, replacing them."""
    create_star(spark, database)
    for table, df in (("staging_la_crime", la), ("staging_nyc_crime", nyc), ("staging_us_cities", zips)):
        cols = [c for c, _ in table_columns(table)]
        _write_staged(df.select(*cols), database, table)
