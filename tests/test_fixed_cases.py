"""Cases at the edges: trailing text in messages, folders as topics, clock changes, days without requests."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightlens.functions.messages import decode_requests
from flightlens.functions.time import at_clock, day_bounds, next_day_if_before
from flightlens.ml import regression


def test_text_after_the_object_is_not_json(spark):
    # Made-up messages.
    good = '{"UUID":"u1","Carrier":"AA","FlightDate":"2016-01-02","Origin":"AAA","Dest":"BBB","DepDelay":1,"Distance":2.0}'
    values = [good, good + " junk", good + good, good + ",7", good + "],[1", "null", "5", "", "[" + good + "]"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    found = {r.i: r.reason for r in decode_requests(rows).select("i", "reason").collect()}
    assert found == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_object", 6: "not_object", 7: "not_json", 8: "not_object"}


def test_messages_are_parsed_once(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/request_messages.parquet")
    plan = decode_requests(messages).where("reason is null").select("uuid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") <= 2  # the call and its rendered name


def test_days_have_24_hours_in_every_session(spark):
    date = F.lit("2016-11-06").cast("date")
    frame = spark.range(1).select(
        F.unix_seconds(next_day_if_before(at_clock(date, F.lit("0010")), at_clock(date, F.lit("2300")))).alias("a"),
        *[F.unix_seconds(b).alias(n) for n, b in zip("st", day_bounds("2016-11-06"), strict=True)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = []
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(tuple(frame.select("*").first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] and found[0][2] - found[0][1] == 86400


def test_unseen_category_is_all_zero(spark):
    rows = spark.createDataFrame([(float(i), 100.0, 1, 1, 1, o, "B", "1", float(i)) for i, o in enumerate("AACD")],
                                 "DepDelay double, Distance double, DayOfMonth int, DayOfWeek int, DayOfYear int, Origin string, Dest string, FlightNum string, ArrDelay double")
    model = regression.fit_delay_regression(rows)
    seen = model.transform(rows.withColumn("Origin", F.lit("Z"))).select("Origin_vec").first()[0]
    assert seen.numNonzeros() == 0 and seen.size == 3
