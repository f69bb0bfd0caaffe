"""Queued prediction requests: typing, enrichment, day selection and stamping.

A request arrives as the raw text of a web form. ``coerce_form_requests``
types it, ``prepare_requests`` adds the route distance and calendar fields and
splits scorable rows from rejects, each with the first field that failed.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.codes import clean_code, clean_text, decimal_text
from flightlens.functions.delay import delay_class, delay_label
from flightlens.functions.messages import encode_json
from flightlens.functions.time import calendar_fields, day_bounds, parse_flight_date, \
    parse_iso_timestamp, utc_date
from flightlens.operators.summaries import route_distances

# Fields a request needs to be scored, in the order they are checked.
REQUIRED_FIELDS = ["Carrier", "Origin", "Dest", "FlightDate", "DepDelay", "Distance"]

PREPARED_COLUMNS = ["RequestId", "Timestamp", "Carrier", "FlightDate", "FlightNum", "Origin",
                    "Dest", "DepDelay", "Distance", "DayOfYear", "DayOfMonth", "DayOfWeek"]
PREPARED_SCHEMA = ("RequestId STRING, Timestamp TIMESTAMP, Carrier STRING, FlightDate DATE, FlightNum STRING, "
                   "Origin STRING, Dest STRING, DepDelay DOUBLE, Distance DOUBLE, DayOfYear INT, DayOfMonth INT, "
                   "DayOfWeek INT")


def coerce_form_requests(tasks: DataFrame) -> DataFrame:
    """Typed form fields; bad or missing values become null."""
    return tasks.select(
        "_id",
        parse_iso_timestamp("Timestamp").alias("Timestamp"),
        clean_code("Carrier").alias("Carrier"),
        parse_flight_date("FlightDate").alias("FlightDate"),
        clean_code("Origin").alias("Origin"),
        clean_code("Dest").alias("Dest"),
        clean_text("FlightNum").alias("FlightNum"),
        decimal_text("DepDelay").alias("DepDelay"),
    )


def first_missing(fields: list[str]) -> Column:
    """Name of the first null field, or null when all are present."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in fields:
        expr = expr.when(F.col(name).isNull(), F.lit(name))
    return expr


def enrich_requests(tasks: DataFrame, distances: DataFrame) -> DataFrame:
    """Typed requests with route distance, calendar fields and a reject reason.

    The lookup ``distances`` (Origin, Dest, Distance) is one row per directed route, so the join's build side
    is bounded by the number of airport pairs, not by the number of flights.
    """
    typed = coerce_form_requests(tasks).withColumnRenamed("_id", "RequestId")
    with_distance = typed.join(distances, ["Origin", "Dest"], "left")
    cal = calendar_fields("FlightDate")
    return (with_distance
            .select(*[c for c in typed.columns], "Distance",
                    *[v.alias(k) for k, v in cal.items()])
            .withColumn("reason", first_missing(REQUIRED_FIELDS)))


def prepare_requests(tasks: DataFrame, flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into scorable rows and rejects (with the first failing field)."""
    enriched = enrich_requests(tasks, route_distances(flights))
    good = enriched.where(F.col("reason").isNull()).select(*PREPARED_COLUMNS)
    rejects = enriched.where(F.col("reason").isNotNull()).select(
        "RequestId", "reason", *[c for c in PREPARED_COLUMNS if c != "RequestId"])
    return good, rejects


def decided_requests(tasks: DataFrame, distances: DataFrame) -> DataFrame:
    """Every request once: prepared with a null reason, or only its id and the reason why it can't be scored."""
    enriched = enrich_requests(tasks, distances)
    values = [c for c in PREPARED_COLUMNS if c != "RequestId"]
    return enriched.select("RequestId", *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in values], "reason")


REQUEST_MESSAGE_FIELDS = ["UUID", "Timestamp", "Carrier", "FlightDate", "FlightNum", "Origin", "Dest",
                          "DepDelay", "Distance", "DayOfYear", "DayOfMonth", "DayOfWeek"]


def request_messages_of(prepared: DataFrame) -> DataFrame:
    """(key, value) messages of prepared requests; a null FlightNum is left out of the JSON."""
    fields = prepared.withColumn("UUID", F.col("RequestId"))
    return fields.select(F.col("RequestId").alias("key"),
                         encode_json(REQUEST_MESSAGE_FIELDS, keep_nulls=False).alias("value"))


def in_day(ts: str, iso_date: str) -> Column:
    """True for timestamps in [D, D+1) UTC; midnight of D counts, midnight of D+1 does not."""
    start, end = day_bounds(iso_date)
    return (F.col(ts) >= start) & (F.col(ts) < end)


def day_requests(tasks: DataFrame, iso_date: str) -> DataFrame:
    """Ids and parsed times of the requests made on one UTC day."""
    parsed = tasks.select("_id", parse_iso_timestamp("Timestamp").alias("Timestamp"))
    return parsed.where(in_day("Timestamp", iso_date))


def day_tasks(tasks: DataFrame, iso_date: str) -> DataFrame:
    """The raw task rows made on one UTC day, all columns unchanged."""
    start, end = day_bounds(iso_date)
    ts = parse_iso_timestamp("Timestamp")
    return tasks.where((ts >= start) & (ts < end))


def unknown_route_requests(tasks: DataFrame, flights: DataFrame) -> DataFrame:
    """Requests whose directed route was never flown, noting a known reverse route."""
    typed = coerce_form_requests(tasks).where(
        F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    flown = flights.select("Origin", "Dest").distinct()
    unknown = typed.join(flown, ["Origin", "Dest"], "left_anti")
    reverse = flown.select(F.col("Dest").alias("Origin"), F.col("Origin").alias("Dest"),
                           F.lit(True).alias("reverse_known"))
    return (unknown.join(reverse, ["Origin", "Dest"], "left")
            .select("_id", "Origin", "Dest",
                    F.coalesce("reverse_known", F.lit(False)).alias("reverse_known")))


def uuid4_from(key: Column, seed: str) -> Column:
    """A version-4 UUID drawn from a seeded hash of a unique key.

    The value is random across runs (a fresh seed per run) but a pure function
    of the row within a run, so a retried task assigns the same id again.
    """
    h = F.sha2(F.concat(F.lit(seed), F.lit(":"), key), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)),
                       F.substring(h, 21, 12))


def stamp_requests(tasks: DataFrame, now: dt.datetime | None = None,
                   seed: str | None = None) -> DataFrame:
    """Give each request a UUID and, where it lacks one, the job's start time.

    The start time is taken once on the driver and the UUID is a seeded hash of
    the unique ``_id``, so re-running a failed task cannot change either.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    seed = seed or secrets.token_hex(16)
    parsed = parse_iso_timestamp("Timestamp")
    return tasks.select(
        "_id",
        uuid4_from(F.col("_id"), seed).alias("UUID"),
        F.coalesce(parsed, F.lit(now).cast("timestamp")).alias("Timestamp"),
        parsed.isNull().alias("stamped"),
    )


def with_stand_in_prediction(prepared: DataFrame) -> DataFrame:
    """Attach the class of DepDelay as a stand-in prediction, for consumers of predictions."""
    return prepared.withColumn("Prediction", delay_class("DepDelay"))


def label_predictions(scored: DataFrame) -> DataFrame:
    """Add the display label of each predicted class."""
    return scored.withColumn("label", delay_label("Prediction"))


def daily_request_volume(tasks: DataFrame) -> DataFrame:
    """Requests per UTC day and carrier, with resubmissions counted once as forms.

    Distinct forms are counted by grouping first on the full form and then on
    the day and carrier, which keeps both steps partially aggregated.
    """
    ts = parse_iso_timestamp("Timestamp")
    form = [clean_code("Carrier").alias("Carrier"), F.col("FlightDate"),
            clean_code("Origin").alias("Origin"), clean_code("Dest").alias("Dest"),
            F.col("FlightNum"), F.col("DepDelay")]
    typed = tasks.select(utc_date(ts).alias("day"), *form).where(F.col("day").isNotNull())
    per_form = (typed.groupBy("day", "Carrier", "FlightDate", "Origin", "Dest", "FlightNum",
                              "DepDelay")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_form.groupBy("day", "Carrier")
            .agg(F.sum("n").cast("long").alias("tasks"), F.count(F.lit(1)).alias("forms")))
