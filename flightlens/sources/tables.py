"""Declared schemas of the input tables and their Parquet readers.

Every table is read with its schema spelled out, so a file whose columns drift
fails loudly instead of changing types downstream, and Parquet scans only the
columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.session import table_path

# Raw on-time records, one row per scheduled flight.
FLIGHTS_SCHEMA = (
    "Year INT, Month INT, DayofMonth INT, DayOfWeek INT, FlightDate STRING, Carrier STRING, "
    "TailNum STRING, FlightNum STRING, Origin STRING, Dest STRING, CRSDepTime STRING, "
    "DepTime STRING, DepDelay DOUBLE, CRSArrTime STRING, ArrTime STRING, ArrDelay DOUBLE, "
    "Cancelled DOUBLE, CancellationCode STRING, Diverted DOUBLE, CRSElapsedTime DOUBLE, "
    "AirTime DOUBLE, Distance DOUBLE, CarrierDelay DOUBLE, WeatherDelay DOUBLE, "
    "NASDelay DOUBLE, SecurityDelay DOUBLE, LateAircraftDelay DOUBLE"
)

# On-time records of airplanes flying connected legs, each with an id of its own.
ROTATION_LEGS_SCHEMA = (
    "record_id BIGINT, FlightDate STRING, Carrier STRING, TailNum STRING, FlightNum STRING, Origin STRING, "
    "Dest STRING, CRSDepTime STRING, CRSArrTime STRING, DepDelay DOUBLE, ArrDelay DOUBLE, Cancelled DOUBLE, "
    "Diverted DOUBLE, LateAircraftDelay DOUBLE"
)

# Aircraft registry, one row per registration.
AIRPLANES_SCHEMA = (
    "TailNum STRING, Owner STRING, OwnerState STRING, Manufacturer STRING, Model STRING, "
    "ManufacturerYear STRING, SerialNumber STRING, EngineManufacturer STRING, EngineModel STRING"
)

# Carrier profiles.
AIRLINES_SCHEMA = (
    "CarrierCode STRING, Name STRING, url STRING, domain STRING, logo_url STRING, summary STRING"
)

# Queued batch prediction requests as typed into the web form.
PREDICTION_TASKS_SCHEMA = (
    "_id STRING, Timestamp STRING, Carrier STRING, FlightDate STRING, Origin STRING, "
    "Dest STRING, FlightNum STRING, DepDelay STRING"
)

# The request topic as a table: one row per message, as a topic reader returns it.
REQUEST_MESSAGES_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
)

# Logged flight searches; a field that is null or has no token is not supplied.
FLIGHT_SEARCHES_SCHEMA = (
    "search_id BIGINT, searched_at TIMESTAMP, Carrier STRING, FlightDate STRING, Origin STRING, "
    "Dest STRING, TailNum STRING, FlightNum STRING, start INT"
)

# Logged airplane searches over the registry's nine columns.
AIRPLANE_SEARCHES_SCHEMA = (
    "search_id BIGINT, searched_at TIMESTAMP, TailNum STRING, Owner STRING, OwnerState STRING, "
    "Manufacturer STRING, Model STRING, ManufacturerYear STRING, SerialNumber STRING, "
    "EngineManufacturer STRING, EngineModel STRING, start INT"
)

# Page lookups made by the web pages.
PAGE_VIEWS_SCHEMA = (
    "view_id BIGINT, viewed_at TIMESTAMP, page STRING, Carrier STRING, FlightDate STRING, "
    "FlightNum STRING, Origin STRING, Dest STRING, TailNum STRING"
)

SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "rotation_legs": ROTATION_LEGS_SCHEMA,
    "airplanes": AIRPLANES_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "prediction_tasks": PREDICTION_TASKS_SCHEMA,
    "request_messages": REQUEST_MESSAGES_SCHEMA,
    "flight_searches": FLIGHT_SEARCHES_SCHEMA,
    "airplane_searches": AIRPLANE_SEARCHES_SCHEMA,
    "page_views": PAGE_VIEWS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def rotation_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rotation_legs")


def airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airplanes")


def airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airlines")


def prediction_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_tasks")


def request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_messages")


def flight_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_searches")


def airplane_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airplane_searches")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")
