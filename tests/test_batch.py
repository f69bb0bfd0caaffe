"""Day buckets, the keyed result store and reruns."""

from __future__ import annotations

import datetime as dt
from flightlens.sources import buckets


def test_rewriting_a_day_with_no_rows_empties_only_that_day(spark, scratch_dir):
    base = f"{scratch_dir}/t"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    buckets.write_day(rows, base, "2016-11-01")
    buckets.write_day(rows.limit(1), base, "2016-11-02")
    buckets.write_day(rows.limit(0), base, "2016-11-01")
    got = buckets.read_days(spark, base, "k STRING, v INT, day DATE").groupBy("day").count().collect()
    assert {r["day"]: r["count"] for r in got} == {dt.date(2016, 11, 2): 1}


def test_write_days_replaces_exactly_the_range(spark, scratch_dir):
    base = f"{scratch_dir}/r"
    old = spark.createDataFrame([("x", dt.date(2016, 11, d)) for d in (1, 2, 3, 9)], "k string, day date")
    buckets.write_days(old, base, [dt.date(2016, 11, d) for d in (1, 2, 3, 9)])
    new = spark.createDataFrame([("y", dt.date(2016, 11, 2))], "k string, day date")
    buckets.write_days(new, base, [dt.date(2016, 11, d) for d in (1, 2, 3)])
    got = sorted((r["day"].day, r["k"]) for r in buckets.read_days(spark, base, "k STRING, day DATE").collect())
    assert got == [(2, "y"), (9, "x")]


def test_upsert_is_idempotent_and_leaves_other_days(spark, scratch_dir):
    base = f"{scratch_dir}/store"
    d1, d2 = dt.date(2016, 11, 1), dt.date(2016, 11, 2)
    first = spark.createDataFrame([("a", 1.0, d1), ("b", 2.0, d2)], "RequestId string, v double, day date")
    buckets.upsert_by_key(first, base, "RequestId")
    again = spark.createDataFrame([("a", 5.0, d1), ("c", 3.0, d1)], "RequestId string, v double, day date")
    buckets.upsert_by_key(again, base, "RequestId")
    buckets.upsert_by_key(again, base, "RequestId")
    got = sorted((r["RequestId"], r["v"]) for r in
                 buckets.read_days(spark, base, "RequestId STRING, v DOUBLE, day DATE").collect())
    assert got == [("a", 5.0), ("b", 2.0), ("c", 3.0)]


def test_midnight_counts_for_its_own_day(spark):
    from flightlens.operators.requests import day_requests
    # Made-up request times for the test.
    tasks = spark.createDataFrame([("a", "2016-11-15T00:00:00"), ("b", "2016-11-16T00:00:00Z"),
                                   ("c", "2016-11-15T23:59:59.999999"), ("d", None)],
                                  "_id string, Timestamp string")
    got = sorted(r["_id"] for r in day_requests(tasks, "2016-11-15T10:00:00").collect())
    assert got == ["a", "c"]
