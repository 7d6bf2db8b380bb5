"""Reference SQL for DuckDB that states what several jobs return.

Each ``<name>.sql`` file holds one query over the source tables registered
as views under their own names.  A first line ``-- with: a, b`` names shared
common-table-expression files (``a.sql``, ``b.sql``) to put in front of it.
Tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
SHARED = ("star_tables", "dim_other_tables")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in SHARED)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    ctes = []
    for part in first[len("-- with:"):].split(","):
        shared = (_HERE / f"{part.strip()}.sql").read_text()
        ctes.append("\n".join(line for line in shared.splitlines() if not line.startswith("--")))
    return "WITH " + ",\n".join(ctes) + "\n" + body
