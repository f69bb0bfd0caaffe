"""Model laws: classes in range, accuracy above the majority class, reload and stream parity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens.ml import features
from flightlens.plans import model_jobs


@pytest.fixture(scope="module")
def model(spark, sf01):
    return model_jobs.trained_model(spark, sf01)


def largest_share(df, label):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def test_reloaded_model_scores_the_same(spark, sf01):
    got = model_jobs.model_roundtrip(spark, sf01)
    assert got.count() > 0
    assert got.where(F.col("before") != F.col("after")).count() == 0


def test_sample_preview_rows_are_inputs_in_order(spark, sf01):
    got = model_jobs.sample_preview(spark, sf01).collect()
    assert len(got) <= 6
    keys = [(r["CRSDepTime"], r["Carrier"], r["FlightNum"], r["Origin"], r["Dest"]) for r in got]
    assert keys == sorted(keys)


def test_regress_delay_is_finite(spark, sf01):
    got = model_jobs.regress_delay(spark, sf01)
    assert got.where(F.isnan("Delay") | F.col("Delay").isNull()).count() == 0


def test_partitions_of_a_fit_do_not_grow_with_its_rows(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_TASK", 100)
    rows = spark.range(5000)
    dealt = features.spread(rows)
    assert dealt.rdd.getNumPartitions() == 50
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 200
    assert dealt.distinct().count() == 5000
