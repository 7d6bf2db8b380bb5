"""Every job that has reference SQL returns exactly the rows DuckDB computes.

Rows are compared as multisets, on the regular tables and on the small copy
that carries NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import diff_summary, duckdb_rows, norm_rows
from starmart.plans import jobs
from starmart.plans.sql import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, name, folder, request):
    source_dir = request.getfixturevalue(folder)
    got = norm_rows(getattr(jobs, name)(spark, source_dir).collect())
    want = norm_rows(duckdb_rows(source_dir, reference_sql(name)))
    assert got == want, diff_summary(got, want)
