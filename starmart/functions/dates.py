"""Date and time text readers.

Delivered feeds write dates as month/day/year text, sometimes followed by a
time of day.  Every reader here is a built-in Column expression, so it stays
inside whole-stage code generation and never raises on bad input: text that
is not a calendar date becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import as_column

# month/day/year with one- or two-digit month and day and a four-digit year
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# the same date optionally followed by one space and a 12-hour clock time
MDY_12H_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    r"(?: ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM))?$"
)


def date_part(text) -> Column:
    """The text before the first space (all of it when there is none)."""
    return F.substring_index(as_column(text), " ", 1)


def mdy_date(text) -> Column:
    """Read ``M/D/YYYY`` text before the first space as a date.

    A trailing time such as `` 12:00:00 AM`` is ignored.  NULL, blank, other
    shapes and impossible dates such as ``02/30/2015`` give NULL.
    """
    head = date_part(text)
    return F.when(
        head.rlike(MDY_PATTERN), F.try_to_date(head, "M/d/yyyy")
    )


def is_blank(text) -> Column:
    """True for non-NULL text that is empty or only spaces."""
    return F.trim(as_column(text)) == ""


def date_status(text) -> Column:
    """Classify date text as ``missing``, ``unreadable`` or ``readable``."""
    c = as_column(text)
    return (
        F.when(c.isNull() | is_blank(c), F.lit("missing"))
        .when(mdy_date(c).isNull(), F.lit("unreadable"))
        .otherwise(F.lit("readable"))
    )


def mdy_or_fallback(primary, fallback) -> Column:
    """Read ``primary``; when it is NULL or blank read ``fallback`` instead.

    An unreadable, non-blank primary gives NULL rather than the fallback.
    """
    p = as_column(primary)
    return F.when(p.isNull() | is_blank(p), mdy_date(fallback)).otherwise(
        mdy_date(p)
    )


def mdy_timestamp(text) -> Column:
    """Read ``M/D/YYYY[ h:mm:ss AM|PM]`` (after trimming) as ``timestamp_ntz``.

    Without a time the value is midnight.  Hours run 1-12 with ``12 AM`` as
    midnight; anything else, or an impossible date or time, gives NULL.
    """
    t = F.trim(as_column(text))

    def part(i: int) -> Column:
        return F.regexp_extract(t, MDY_12H_PATTERN, i)

    ok = t.rlike(MDY_12H_PATTERN)
    has_time = part(4) != ""
    hour12 = part(4).try_cast("int")
    minute = part(5).try_cast("int")
    second = part(6).try_cast("int")
    hour24 = F.when(part(7) == "AM", hour12 % 12).otherwise(hour12 % 12 + 12)
    time_ok = (
        ~has_time
        | (hour12.between(1, 12) & minute.between(0, 59) & second.between(0, 59))
    )
    day = F.try_to_date(F.concat_ws("/", part(1), part(2), part(3)), "M/d/yyyy")
    ts = F.when(
        has_time,
        F.try_make_timestamp_ntz(
            years=F.year(day),
            months=F.month(day),
            days=F.dayofmonth(day),
            hours=hour24,
            mins=minute,
            secs=second,
        ),
    ).otherwise(F.to_timestamp_ntz(day))
    return F.when(ok & time_ok & day.isNotNull(), ts)


def year_text(date_col) -> Column:
    """Four-digit year of a date, as text (NULL for a NULL date)."""
    return F.date_format(as_column(date_col), "yyyy")


def year_bounds(first_year: int, last_year: int) -> tuple[Column, Column]:
    """Date literals spanning whole years, so range filters push down."""
    return (
        F.lit(f"{first_year:04d}-01-01").cast("date"),
        F.lit(f"{last_year:04d}-12-31").cast("date"),
    )
