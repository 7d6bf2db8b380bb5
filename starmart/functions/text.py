"""Text helpers shared by the builders: blanks, labels and exact sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def blank_to(text, label: str, also_null: bool = False) -> Column:
    """Replace blank text (empty or only spaces) by ``label``.

    With ``also_null`` a NULL is replaced as well; otherwise NULL stays NULL.
    """
    c = as_column(text)
    cond = F.trim(c) == ""
    if also_null:
        cond = c.isNull() | cond
    return F.when(cond, F.lit(label)).otherwise(c)


def blank_to_null(text) -> Column:
    """NULL for blank text, the text itself otherwise."""
    c = as_column(text)
    return F.when(F.trim(c) != "", c)


def relabel(key, label, overrides: dict) -> Column:
    """Show ``overrides[k]`` in place of ``label`` where ``key`` equals ``k``."""
    out = as_column(label)
    for k, text in overrides.items():
        out = F.when(as_column(key) == F.lit(k), F.lit(text)).otherwise(out)
    return out


def utf8_length(text) -> Column:
    """Length in UTF-8 bytes, the unit declared text limits count in."""
    return F.octet_length(as_column(text))


def first_chars(text, n: int) -> Column:
    """The first ``n`` characters (one-based substring)."""
    return F.substring(as_column(text), 1, n)
