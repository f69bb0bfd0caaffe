"""Sources and sinks: JSON Lines round trips, document and topic stand-ins."""

from __future__ import annotations

import datetime as dt

from flightlens.sources import jsonl, topic


def test_jsonl_round_trip_keeps_microseconds_and_compresses(spark, scratch_dir):
    df = spark.createDataFrame([(dt.datetime(2016, 12, 20, 18, 6, 45, 307114), dt.date(2016, 12, 25), None)],
                               "Timestamp timestamp, FlightDate date, FlightNum string")
    path = f"{scratch_dir}/export"
    jsonl.write_jsonl(df, path, compression="bzip2")
    jsonl.write_jsonl(df, path, compression="bzip2")
    back = jsonl.read_jsonl(spark, path, "Timestamp TIMESTAMP, FlightDate DATE, FlightNum STRING, Extra STRING")
    assert back.collect() == [(dt.datetime(2016, 12, 20, 18, 6, 45, 307114), dt.date(2016, 12, 25), None, None)]
    import glob
    assert glob.glob(f"{path}/*.bz2")


def test_topic_stand_in_replaces_a_retried_batch(spark, scratch_dir):
    # Made-up messages for the test.
    t = topic.Topic("delay_requests", path=f"{scratch_dir}/topic")
    msgs = spark.createDataFrame([("k1", "{}"), ("k2", "{}")], "key string, value string")
    topic.publish(msgs, t, "b1")
    topic.publish(msgs, t, "b1")
    assert topic.read_published(spark, t).count() == 2
