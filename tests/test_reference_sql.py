"""Every job that has a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from roadpulse import jobs, writes
from roadpulse.operators import reference_sql, reference_sql_names
from tests.oracle import compare, duck

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name, None) or getattr(writes, name)
    diff = compare(job(spark, sf001), duck(sf001), reference_sql(name))
    assert diff is None, diff


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    job = getattr(jobs, name, None) or getattr(writes, name)
    diff = compare(job(spark, odd), duck(odd), reference_sql(name))
    assert diff is None, diff
