"""How far prediction requests have moved from the data the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.codes import route_key
from flightlens.functions.delay import delay_class

DRIFT_FEATURES = ["Carrier", "Origin", "Dest", "Route", "DepDelay"]


def value_counts(rows: DataFrame, name: str) -> DataFrame:
    """(feature, value, ``name``): rows per value of each compared feature; nulls and NaN are left out."""
    dep_delay = delay_class(F.nanvl("DepDelay", F.lit(None))).cast("string")
    values = {"Carrier": F.col("Carrier"), "Origin": F.col("Origin"), "Dest": F.col("Dest"), "Route": route_key(),
              "DepDelay": dep_delay}
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), values[f].alias("value")) for f in DRIFT_FEATURES])
    return (rows.select(F.explode(pairs).alias("p")).where("p.value IS NOT NULL")
            .groupBy("p.feature", "p.value").agg(F.count(F.lit(1)).alias(name)))


def request_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Per feature, half the summed difference between the value shares of requests and training rows.

    0 means the same mix, 1 nothing in common, null that one side has no
    values. ``unseen`` counts the requests whose value no training row has.
    Both sides are reduced to one row per value before they meet.
    """
    counts = (value_counts(requests, "asked").join(value_counts(training, "trained"), ["feature", "value"], "full")
              .na.fill(0, ["asked", "trained"]))
    totals = counts.groupBy("feature").agg(F.sum("asked").alias("requests"), F.sum("trained").alias("rows"))
    gap = F.abs(F.try_divide("asked", "requests") - F.try_divide("trained", "rows"))
    found = (counts.join(totals, "feature").groupBy("feature")
             .agg(F.first("requests").alias("requests"),
                  F.sum(F.when(F.col("trained") == 0, F.col("asked")).otherwise(0)).alias("unseen"),
                  (F.sum(gap) / 2).alias("drift")))
    features = requests.sparkSession.createDataFrame([(f,) for f in DRIFT_FEATURES], "feature STRING")
    return features.join(found, "feature", "left").na.fill(0, ["requests", "unseen"])
