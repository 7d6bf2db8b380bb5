"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

SOURCE_TABLES = (
    "la_crime_reports",
    "nyc_complaints",
    "zip_places",
    "descent_codes",
    "feed_lines",
)


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in row) for row in rows)


def duckdb_rows(source_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def diff_summary(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark: {only_a}\nonly reference: {only_b}"
