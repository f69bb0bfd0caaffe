"""Lookups behind the web pages, answered for a whole log of page views at once.

Flights are first cut down with a semi-join to the keys the views ask for,
then reduced per key, so the join with the views sees one row per key (or the
short list of a route's flights on one day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.time import parse_flight_date
from flightlens.operators.ranking import grouped_positions


def _nulls_last_key(cols: list[str]) -> Column:
    """A struct that orders rows by ``cols`` ascending with nulls last."""
    return F.struct(*[x for c in cols for x in (F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}"))])


def lookup_flight(views: DataFrame, flights: DataFrame) -> DataFrame:
    """The flight each 'flight' view names by carrier, date and number; first by schedule if several."""
    v = (views.where(F.col("page") == "flight")
         .select("view_id", "Carrier", "FlightNum", parse_flight_date("FlightDate").alias("_date")))
    keys = v.select("Carrier", "FlightNum", "_date").distinct()
    shown = ["Origin", "Dest", "TailNum", "CRSDepTime", "DepTime", "ArrTime", "DepDelay", "ArrDelay"]
    order = ["CRSDepTime", "Origin", "Dest", "TailNum", "DepTime", "ArrTime", "DepDelay", "ArrDelay"]
    best = (flights.withColumn("_date", parse_flight_date("FlightDate"))
            .join(keys, ["Carrier", "FlightNum", "_date"], "left_semi")
            .groupBy("Carrier", "FlightNum", "_date")
            .agg(F.min_by(F.struct(*shown), _nulls_last_key(order)).alias("_f")))
    joined = v.join(best, ["Carrier", "FlightNum", "_date"], "left")
    return joined.select("view_id", F.col("_f").isNotNull().alias("found"),
                         *[F.col(f"_f.{c}").alias(c) for c in shown])


def list_route_flights(views: DataFrame, flights: DataFrame) -> DataFrame:
    """For each 'route' view, that route's flights on that day in departure order.

    Each (route, day) is numbered by a range-partitioned sort, so even a
    route-day holding a large share of the table is ordered by many tasks;
    views with no flights get one row with count 0.
    """
    v = (views.where(F.col("page") == "route")
         .select("view_id", "Origin", "Dest", parse_flight_date("FlightDate").alias("_date")))
    keys = v.select("Origin", "Dest", "_date").distinct()
    shown = ["Carrier", "FlightNum", "TailNum", "CRSDepTime", "DepTime", "ArrTime", "DepDelay", "ArrDelay"]
    day = (flights.withColumn("_date", parse_flight_date("FlightDate"))
           .join(keys, ["Origin", "Dest", "_date"], "left_semi")
           .select("Origin", "Dest", "_date", *shown))
    order = [F.col("DepTime").asc_nulls_first(), F.col("ArrTime").asc_nulls_first(),
             *[F.col(c).asc_nulls_last() for c in ["Carrier", "FlightNum", "TailNum", "CRSDepTime",
                                                   "DepDelay", "ArrDelay"]]]
    key = ["Origin", "Dest", "_date"]
    counts = day.groupBy(*key).agg(F.count(F.lit(1)).alias("flight_count"))
    ranked = grouped_positions(day, key, order).join(counts, key)
    joined = v.join(ranked, ["Origin", "Dest", "_date"], "left")
    return joined.select("view_id", F.col("position").cast("int").alias("position"),
                         F.coalesce("flight_count", F.lit(0)).cast("long").alias("flight_count"),
                         *shown)


def airplane_page(views: DataFrame, airplanes: DataFrame, flights: DataFrame) -> DataFrame:
    """Registry entry, flight count and first and last flight date for each 'airplane' view."""
    v = views.where(F.col("page") == "airplane").select("view_id", "TailNum")
    tails = v.select("TailNum").distinct()
    history = (flights.join(tails, "TailNum", "left_semi")
               .withColumn("_date", parse_flight_date("FlightDate"))
               .groupBy("TailNum")
               .agg(F.count(F.lit(1)).alias("flight_count"),
                    F.min("_date").alias("first_date"), F.max("_date").alias("last_date")))
    registry = airplanes.select("TailNum", "Owner", "Manufacturer", "Model",
                                F.lit(True).alias("_registered"))
    joined = v.join(registry, "TailNum", "left").join(history, "TailNum", "left")
    return joined.select("view_id", "TailNum",
                         F.coalesce("_registered", F.lit(False)).alias("registered"),
                         "Owner", "Manufacturer", "Model",
                         F.coalesce("flight_count", F.lit(0)).cast("long").alias("flight_count"),
                         "first_date", "last_date")


def airline_page(views: DataFrame, airlines: DataFrame, flights: DataFrame) -> DataFrame:
    """Profile and fleet size for each 'airline' view; the two lookups are independent."""
    v = views.where(F.col("page") == "airline").select("view_id", "Carrier")
    carriers = v.select("Carrier").distinct()
    fleet = (flights.join(carriers, "Carrier", "left_semi")
             .groupBy("Carrier").agg(F.count_distinct("TailNum").alias("FleetCount")))
    profile = airlines.select(F.col("CarrierCode").alias("Carrier"), "Name", "url")
    joined = v.join(profile, "Carrier", "left").join(fleet, "Carrier", "left")
    return joined.select("view_id", "Carrier", "Name", "url", F.col("FleetCount").cast("int"))
