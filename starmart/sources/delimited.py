"""Parse delivered text lines into typed staging rows, by position.

Feeds arrive as files; their lines are kept as rows of ``(file_name,
line_no, line, received_at)``.  Parsing works on those rows with built-in
expressions only, so each line is parsed independently and in parallel:

* comma-separated feeds allow double-quoted fields in which a comma is data
  and a doubled quote stands for one quote;
* semicolon-separated feeds have no quoting;
* an empty field is NULL, other text is kept exactly;
* line 1 of each file is its header and is skipped whatever it says.

A line that cannot be staged is never dropped silently: ``classify`` gives
every data line either its typed fields or the first rule it breaks
(``empty``, ``quote``, ``fields`` or ``type``), and the quarantine keeps the
latter with the line as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import INTEGER_PATTERN


@dataclass(frozen=True)
class FeedFormat:
    """How one feed's files are laid out."""

    feed: str
    columns: Sequence[tuple[str, str]]
    separator: str = ","
    quoted: bool = True

    @property
    def prefix(self) -> str:
        return f"landing/{self.feed}/"


def feed_of(file_name: str | Column = "file_name") -> Column:
    """The path segment after 'landing/' that names the feed."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^landing/([^/]+)/", 1)


def raw_fields(line: Column, fmt: FeedFormat) -> Column:
    """All fields of a line as a struct of text, parsed by Spark's CSV reader.

    Quoted feeds use double quotes with doubled-quote escapes; unquoted feeds
    treat quotes as ordinary characters.  Empty fields come back NULL.
    """
    schema = ", ".join(f"`_c{i}` string" for i in range(len(fmt.columns)))
    options = {"sep": fmt.separator, "mode": "PERMISSIVE"}
    if fmt.quoted:
        options.update({"quote": '"', "escape": '"'})
    else:
        options.update({"quote": "\u0000", "escape": "\u0000"})
    return F.from_csv(line, schema, options)


def field_count(line: Column, fmt: FeedFormat) -> Column:
    """Number of fields: separators outside quoted sections, plus one."""
    sep = _regex_literal(fmt.separator)
    text = F.regexp_replace(line, '"[^"]*"', "") if fmt.quoted else line
    return F.size(F.split(text, sep, -1))


def _regex_literal(sep: str) -> str:
    return "\\" + sep if sep in r".^$*+?()[]{}|\\" else sep


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _typed(value: Column, typ: str) -> tuple[Column, Column]:
    """Typed value and a flag that is true when non-NULL text breaks the type."""
    if typ == "string":
        return value, F.lit(False)
    if typ.startswith("decimal"):
        digits = int(typ[typ.index("(") + 1 : typ.index(",")])
        ok = value.rlike(r"^[+-]?[0-9]{1,%d}$" % digits)
        return F.when(ok, value.try_cast(typ)), value.isNotNull() & ~ok
    if typ in ("int", "bigint"):
        cast = value.try_cast(typ)
        ok = value.rlike(INTEGER_PATTERN) & cast.isNotNull()
        return F.when(ok, cast), value.isNotNull() & ~ok
    raise ValueError(f"unsupported staging type {typ}")


def classify(lines: DataFrame, fmt: FeedFormat) -> DataFrame:
    """Data lines of one feed with typed fields and a ``reason`` (NULL if good).

    Output columns: the feed's columns, ``file_name``, ``line_no``, ``reason``,
    the delivered ``line`` and ``received_at`` (NULL when the lines lack it).
    """
    rows = lines.where(F.col("file_name").startswith(fmt.prefix) & (F.col("line_no") > 1))
    received = (
        F.col("received_at") if "received_at" in lines.columns else F.lit(None).cast("timestamp_ntz")
    )
    keep = ["file_name", "line_no", "line", "received_at"]
    rows = rows.select(
        "file_name",
        "line_no",
        "line",
        received.alias("received_at"),
        field_count(F.col("line"), fmt).alias("_n"),
        (quote_count(F.col("line")) % 2 == 1).alias("_odd"),
        raw_fields(F.col("line"), fmt).alias("_r"),
    )
    values, bad_type = [], F.lit(False)
    for i, (name, typ) in enumerate(fmt.columns):
        value, broken = _typed(F.col(f"_r._c{i}"), typ)
        values.append(value.alias(name))
        if typ != "string":
            bad_type = bad_type | F.coalesce(broken, F.lit(False))
    rows = rows.select(*keep, "_n", "_odd", bad_type.alias("_bad"), *values)
    n = len(fmt.columns)
    reason = F.when(F.length("line") == 0, F.lit("empty"))
    if fmt.quoted:
        reason = reason.when(F.col("_odd"), F.lit("quote"))
    reason = reason.when(F.col("_n") != n, F.lit("fields")).when(F.col("_bad"), F.lit("type"))
    names = [name for name, _ in fmt.columns]
    return rows.select(*names, "file_name", "line_no", reason.alias("reason"), "line", "received_at")


def staged(lines: DataFrame, fmt: FeedFormat) -> DataFrame:
    """The lines of one feed that parse, as typed staging rows."""
    names = [name for name, _ in fmt.columns]
    return classify(lines, fmt).where(F.col("reason").isNull()).select(*names, "file_name", "line_no")


def rejected(lines: DataFrame, fmts: Sequence[FeedFormat]) -> DataFrame:
    """Every data line of the given feeds that cannot be staged, with its reason."""
    parts = [
        classify(lines, fmt)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", F.lit(fmt.feed).alias("feed"), "reason", "line")
        for fmt in fmts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
