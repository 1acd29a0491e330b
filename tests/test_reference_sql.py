"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import duck_connection, diff, rows_of_duck, rows_of_spark, same_multiset
from ordermill import jobs
from ordermill.plans.reference_sql import reference_sql, reference_sql_names

ORDERED = {"profit_by_year", "profit_by_year_category", "profit_by_customer", "profit_by_year_customer"}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, duck, name):
    cols, got = rows_of_spark(getattr(jobs, name)(spark, sf001))
    expected_cols, expected = rows_of_duck(duck, reference_sql(name))
    assert cols == expected_cols
    assert same_multiset(expected, got), diff(expected, got)
    if name in ORDERED:
        assert got == expected, "rows are not in key order"
