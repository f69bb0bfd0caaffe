"""Tables named by a manifest: what readers see while writers fail, race or merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlens.sources import buckets

DAYS = "k STRING, day DATE"


def _folders(table) -> int:
    return sum(map(len, table.read()["levels"]))


def test_rows_of_other_days_are_refused_before_anything_changes(spark, scratch_dir):
    day = dt.date(2016, 11, 1)
    buckets.write_days(spark.createDataFrame([("a", day)], "k string, day date"), scratch_dir, [day])
    with pytest.raises(ValueError):
        buckets.write_days(spark.createDataFrame([("b", day), ("c", None)], "k string, day date"), scratch_dir, [day])
    assert [r.k for r in buckets.read_days(spark, scratch_dir, DAYS).collect()] == ["a"]


def _smallest(rows):
    return rows.groupBy("k").agg(F.min("v").alias("v"))
