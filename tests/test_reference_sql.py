"""Every query with a plain-SQL reference definition returns the same rows as it."""

from __future__ import annotations

import pytest

from cashtrail.plans import jobs
from cashtrail.plans.reference_sql import reference_queries, reference_sql
from tests.compare import diff, duckdb_over


@pytest.fixture(scope="module")
def duck(sf_medium):
    return duckdb_over(sf_medium)


@pytest.fixture(scope="module")
def duck_odd(sf_odd):
    return duckdb_over(sf_odd)


def _check(spark, folder, duck, name):
    result = getattr(jobs, name)(spark, folder)
    ref = duck.execute(reference_sql(name))
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert result.columns == ref_cols, f"columns differ: {result.columns} vs {ref_cols}"
    problems = diff(result.collect(), ref_rows)
    assert not problems, problems


@pytest.mark.parametrize("name", reference_queries())
def test_query_matches_reference(spark, sf_medium, duck, name):
    _check(spark, sf_medium, duck, name)


@pytest.mark.parametrize("name", reference_queries())
def test_query_matches_reference_on_odd_rows(spark, sf_odd, duck_odd, name):
    """The folder of tables with NULLs, repeated rows and repeated keys."""
    _check(spark, sf_odd, duck_odd, name)
