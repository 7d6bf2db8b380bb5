"""Lenient number readers for text columns.

Each reader accepts only plain digits (with an optional sign, and for
decimals one decimal point) after trimming spaces, and yields NULL for
anything else instead of raising under ANSI mode.  That keeps junk such as
``N/A``, ``1.5`` in an integer column, or ``-942`` in an age group from
failing a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import as_column

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def int_or_null(text, trim: bool = True) -> Column:
    """Whole-number text as ``int``; NULL if blank, not whole or out of range."""
    c = as_column(text)
    t = F.trim(c) if trim else c
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def whole_number_or_null(text, digits: int = 18) -> Column:
    """Whole-number text of at most ``digits`` digits as ``decimal(digits,0)``."""
    c = as_column(text)
    pattern = r"^[+-]?[0-9]{1,%d}$" % digits
    return F.when(c.rlike(pattern), c.try_cast(f"decimal({digits},0)"))


def double_or_null(text) -> Column:
    """Plain decimal text as ``double``; NULL for blanks and other text."""
    t = F.trim(as_column(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def decimal_or_null(text, precision: int = 12, scale: int = 9) -> Column:
    """Plain decimal text as ``decimal(precision, scale)``; NULL otherwise."""
    t = F.trim(as_column(text))
    return F.when(
        t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})")
    )


def band(value, bands: list[tuple[int, int, str]]) -> Column:
    """Label inclusive integer ranges; NULL outside all of them."""
    v = as_column(value)
    out = None
    for lo, hi, label in bands:
        cond = v.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
