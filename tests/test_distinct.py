"""Exact duplicates, removed or reported, whatever the number of rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens.operators import summaries


def test_distinct_rows_are_dealt_once_to_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(summaries, "DISTINCT_ROWS", 50)
    rows = [(f"N{i % 500}", None if i % 7 else i % 3, -0.0 if i % 2 else 0.0) for i in range(2000)] * 2
    df = spark.createDataFrame(rows, "TailNum string, n int, delay double")
    got = summaries.distinct_rows(df)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, df.distinct().collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


@pytest.mark.parametrize("most", [0, 1000])
def test_duplicate_records_are_found_before_rows_are_compared(spark, monkeypatch, most):
    monkeypatch.setattr(summaries, "MAX_BROADCAST_HASHES", most)
    shown = ["Carrier", "FlightDate", "FlightNum", "Origin", "Dest", "CRSDepTime"]
    # Made-up flights for the test: copies with nulls, with NaN and with both zeros, and rows that differ only in where a null stands.
    rows = [("AA", "2016-01-01", str(i), "ATL", None, "0900", 1.0, None) for i in range(300)]
    rows += [("B6", None, "1", "JFK", "SEA", None, z, float("nan")) for z in (0.0, -0.0, 0.0)]
    rows += [("DL", "2016-01-02", "2", "LAX", "BOS", "1000", *delays) for delays in [(None, 5.0), (5.0, None)]]
    rows += rows[:40] + [(None,) * 8] * 2
    flights = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in shown) + ", DepDelay double, ArrDelay double")
    want = flights.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(*shown, "copies")
    got = summaries.duplicate_flight_records(flights)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert got.count() == 42
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" if most else "REPARTITION_BY_NUM") in plan
