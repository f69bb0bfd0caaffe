"""Approximate reports stay within their error bounds; samples hold real rows."""

from __future__ import annotations

import bisect
import math
from collections import Counter

from pyspark.sql import functions as F

from flightlens.ml import features
from flightlens.plans import model_jobs, reports
from flightlens.sources import tables


def test_route_quantiles_have_the_right_ranks(spark, sf01):
    delays = {(r["Origin"], r["Dest"]): sorted(r["d"]) for r in tables.flights(spark, sf01)
              .groupBy("Origin", "Dest").agg(F.collect_list("ArrDelay").alias("d")).collect() if r["d"]}
    rows = reports.route_delay_quantiles(spark, sf01).collect()
    assert len(rows) == len(delays)
    for r in rows:
        known = delays[r["Origin"], r["Dest"]]
        assert r["n"] == len(known)
        for value, share in [(r["p50"], 0.5), (r["p90"], 0.9)]:
            slack = 1 + 0.01 * len(known)
            assert bisect.bisect_left(known, value) - slack <= share * len(known) <= bisect.bisect_right(known, value) + slack


def test_fleet_estimates_are_close_to_the_exact_counts(spark, sf01):
    exact = {r["Carrier"]: r["n"] for r in tables.flights(spark, sf01).groupBy("Carrier")
             .agg(F.count_distinct("TailNum").alias("n")).collect()}
    rows = reports.approx_fleet_size(spark, sf01)
    estimate = [c for c in rows.columns if c != "Carrier"][0]
    got = {r["Carrier"]: r[estimate] for r in rows.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - n) <= max(1, math.ceil(0.05 * n)) for c, n in exact.items())


def test_the_preview_shows_the_first_rows_of_its_sample(spark, sf01):
    shown = ["CRSDepTime", "Carrier", "FlightNum", "Origin", "Dest", "DepDelay", "ArrDelay"]
    preview = [tuple(r)[:7] for r in model_jobs.sample_preview(spark, sf01).collect()]
    rows = features.training_rows(tables.flights(spark, sf01)).select(*shown)
    assert len(preview) == model_jobs.PREVIEW_ROWS
    assert not Counter(preview) - Counter(map(tuple, rows.collect()))
