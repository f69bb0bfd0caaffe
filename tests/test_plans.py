"""Physical plans: pruned scans, pushed filters, partial aggregation and no Python evaluation."""

from __future__ import annotations

import pytest

from flightlens.operators import requests
from flightlens.plans import reports
from flightlens.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["route_delay_stats", "search_flights", "unknown_route_requests",
                                  "validate_request_messages", "lookup_flight", "airport_daily_traffic"])
def test_no_python_evaluation(spark, sf01, name):
    text = plan(getattr(reports, name)(spark, sf01))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns_and_combines_partially(spark, sf01):
    text = plan(reports.route_delay_stats(spark, sf01))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert "Origin" in read and "ArrDelay" in read and "TailNum" not in read
    assert "partial_count" in text or "partial_avg" in text


def test_day_bucket_read_prunes_other_days(spark, scratch_dir):
    from flightlens.sources import buckets
    rows = spark.createDataFrame([("a",)], "k string")
    for d in ("2016-11-01", "2016-11-02"):
        buckets.write_day(rows, f"{scratch_dir}/b", d)
    text = plan(buckets.read_day(spark, f"{scratch_dir}/b", "2016-11-02T08:00:00", "k STRING, day DATE"))
    assert "PartitionFilters: [isnotnull(day" in text and "2016-11-02" in text


def test_feature_export_is_sorted_and_compressed(spark, sf001, scratch_dir):
    import glob
    from flightlens.ml.features import FEATURE_ORDER
    from flightlens.plans import model_jobs
    table = model_jobs.extract_features(spark, sf001, out_dir=scratch_dir)
    assert glob.glob(f"{scratch_dir}/features_jsonl/*.bz2")
    parts = sorted(glob.glob(f"{scratch_dir}/features/*.parquet"))
    keys = []
    for part in parts:
        for r in spark.read.parquet(part).collect():
            keys.append(tuple((r[c] is not None, r[c]) if r[c] is not None else (False, 0) for c in FEATURE_ORDER))
    assert keys == sorted(keys)
    assert len(keys) == table.count()


def test_feature_export_parts_follow_the_sort_order(spark, sf001, scratch_dir):
    import glob
    from flightlens.ml.features import FEATURE_ORDER
    from flightlens.plans import model_jobs
    from flightlens.sources.jsonl import read_jsonl
    from flightlens.ml.features import FEATURE_SCHEMA
    model_jobs.extract_features(spark, sf001, out_dir=scratch_dir)
    keys = []
    for part in sorted(glob.glob(f"{scratch_dir}/features_jsonl/part-*.bz2")):
        for r in read_jsonl(spark, part, FEATURE_SCHEMA).collect():
            keys.append(tuple((r[c] is not None, r[c]) if r[c] is not None else (False, 0) for c in FEATURE_ORDER))
    assert keys and keys == sorted(keys)


def test_request_preparation_has_no_python_evaluation(spark, sf01):
    good, rejects = requests.prepare_requests(tables.prediction_tasks(spark, sf01), tables.flights(spark, sf01))
    for frame in (good, rejects):
        assert "Python" not in plan(frame) and "Pandas" not in plan(frame)
