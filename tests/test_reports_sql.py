"""Each report with expected-result SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from flightlens.plans import reports
from flightlens.plans import sql as expected
from tests.compare import assert_same, duck

ORDERED = {"flights_by_month", "manufacturer_totals", "routes_by_distance", "delay_histogram"}
REPORTS = [n for n in expected.names() if hasattr(reports, n)]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf01, name):
    df = getattr(reports, name)(spark, sf01)
    assert_same(df, duck(sf01), expected.load(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(reports, name)(spark, odd)
    assert_same(df, duck(odd), expected.load(name), ordered=name in ORDERED)
