"""Column expressions on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightlens.functions import codes, delay, time as T
from flightlens.functions.messages import decode_requests


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_route_key_is_null_when_a_part_is_null(spark):
    got = one(spark, codes.route_key("o", "d"), [("ATL", "SFO"), ("ATL", None)], "o string, d string")
    assert got == ["ATL-SFO", None]


def test_clock_parsing(spark):
    clocks = [("0005",), ("905",), ("2400",), ("2575",), (None,), ("0",), ("12345",), ("9a5",), ("",), ("2360",)]
    got = one(spark, T.clock_minutes("c"), clocks, "c string")
    assert got == [5, 9 * 60 + 5, 23 * 60 + 59, None, None, 0, None, None, None, None]


def test_schedule_timestamp_and_overnight(spark):
    rows = [("2016-01-01", "2300", "0100"), ("2016-01-01", "1000", "1000"), ("2016-01-01", "2400", "0005")]
    df = spark.createDataFrame(rows, "d string, dep string, arr string")
    date = T.parse_flight_date("d")
    out = df.select(T.at_clock(date, "dep").alias("dep"), T.at_clock(date, "arr").alias("arr"))
    got = out.select("dep", T.next_day_if_before("arr", "dep").alias("arr")).collect()
    assert got[0]["arr"] == dt.datetime(2016, 1, 2, 1, 0)
    assert got[1]["arr"] == got[1]["dep"] == dt.datetime(2016, 1, 1, 10, 0)
    assert got[2]["dep"] == dt.datetime(2016, 1, 1, 23, 59)
    assert got[2]["arr"] == dt.datetime(2016, 1, 2, 0, 5)


def test_calendar_fields(spark):
    df = spark.createDataFrame([("2015-12-31",), ("2016-12-25",), ("2016-12-31",)], "d string")
    cal = T.calendar_fields(T.parse_flight_date("d"))
    got = [tuple(r) for r in df.select(cal["DayOfYear"], cal["DayOfMonth"], cal["DayOfWeek"]).collect()]
    assert got == [(365, 31, 4), (360, 25, 7), (366, 31, 6)]


def test_flight_date_parsing(spark):
    rows = [("2015-12-30T16:00:00.000-08:00",), ("2015-02-30",), ("2016-03-01",), ("junk",), (None,),
            ("2016-11-01T23:30:00Z",)]
    got = one(spark, T.parse_flight_date("d"), rows, "d string")
    assert got == [dt.date(2015, 12, 31), None, dt.date(2016, 3, 1), None, None, dt.date(2016, 11, 1)]


def test_iso_timestamps_without_zone_are_utc(spark):
    rows = [("2016-11-01T04:02:18.087425",), ("2016-11-02T04:42:15.304378Z",), ("2016-11-01T07:32:35+00:00",),
            ("2016-11-01T07:32:35+01:00",), ("2016-11-01",), ("x",)]
    got = one(spark, T.parse_iso_timestamp("t"), rows, "t string")
    assert got == [dt.datetime(2016, 11, 1, 4, 2, 18, 87425), dt.datetime(2016, 11, 2, 4, 42, 15, 304378),
                   dt.datetime(2016, 11, 1, 7, 32, 35), dt.datetime(2016, 11, 1, 6, 32, 35), None, None]


def test_decimal_text(spark):
    rows = [("5",), ("5.0",), (" 12 ",), ("x",), ("",), (None,), ("1,5",), ("-3.5",), ("+2",), ("1e3",)]
    got = one(spark, codes.decimal_text("v"), rows, "v string")
    assert got == [5.0, 5.0, 12.0, None, None, None, None, -3.5, 2.0, None]


def test_tokens_keep_unicode_letters(spark):
    got = one(spark, codes.tokens("v"), [("Boreal Aircraft-Co.",), ("  ",), (None,), ("Ærø 9",)], "v string")
    assert got == [["boreal", "aircraft", "co"], [], [], ["ærø", "9"]]


def test_delay_class_edges(spark):
    rows = [(-16.0,), (-15.0,), (-0.5,), (0.0,), (-0.0,), (29.9,), (30.0,), (None,)]
    got = one(spark, delay.delay_class("m"), rows, "m double")
    assert got == [0.0, 1.0, 1.0, 2.0, 2.0, 2.0, 3.0, None]


def test_delay_labels(spark):
    got = one(spark, delay.delay_label("p"), [(0.0,), (3.0,), (None,), (7.0,)], "p double")
    assert got == ["Early (15+ Minutes Early)", "Very Late (30+ Minutes Late)", None, None]


def test_message_decoding_rejects_bad_messages(spark):
    # Made-up messages for the test.
    good = b'{"UUID":"u1","Carrier":"AA","Origin":"ATL","Dest":"ORD","FlightDate":"2016-12-25","DepDelay":-100.0,"Distance":606.0,"Timestamp":"2016-12-20T18:06:45.307114"}'
    rows = [(0, 0, good), (0, 1, b"junk"), (0, 2, b""), (0, 3, b'{"Hello": "World!"}'), (0, 4, b"[1, 2]"),
            (0, 5, good.replace(b'-100.0', b'"5.0"')), (0, 6, good.replace(b',"Distance":606.0', b"")),
            (0, 7, good.replace(b"2016-12-25", b"2016-13-45")), (0, 8, good.replace(b'"UUID":"u1"', b'"UUID":""')),
            (0, 9, good.replace(b'"Carrier":"AA",', b"")), (0, 10, good.replace(b'"AA"', b'"A\xff"'))]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    got = {r["offset"]: (r["reason"], r["uuid"], r["DepDelay"], r["FlightDate"])
           for r in decode_requests(df).collect()}
    assert got[0] == (None, "u1", -100.0, dt.date(2016, 12, 25))
    assert [got[i][0] for i in range(1, 11)] == ["not_json", "not_json", "missing_uuid", "not_object",
                                                 "bad_delay", "missing_distance", "bad_date", "missing_uuid",
                                                 "missing_field", "not_json"]
    assert all(got[i][1] is None for i in range(1, 11))


def test_json_encoding_keeps_microseconds(spark):
    from flightlens.functions.messages import encode_json
    df = spark.createDataFrame([(dt.datetime(2016, 12, 20, 18, 6, 45, 307114), None)], "Timestamp timestamp, n string")
    text = df.select(encode_json(["Timestamp", "n"], keep_nulls=True)).first()[0]
    assert text == '{"Timestamp":"2016-12-20T18:06:45.307114","n":null}'
    back = spark.createDataFrame([(text,)], "s string").select(
        T.parse_iso_timestamp(F.get_json_object("s", "$.Timestamp"))).first()[0]
    assert back == dt.datetime(2016, 12, 20, 18, 6, 45, 307114)
