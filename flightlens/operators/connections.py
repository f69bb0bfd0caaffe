"""One-stop connections for requests that no direct flight serves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.requests import unknown_route_requests
from flightlens.operators.summaries import route_distances


def suggest_connections(tasks: DataFrame, flights: DataFrame) -> DataFrame:
    """The shortest one-stop connection of every request whose route was never flown.

    Lengths are whole miles. ``options`` counts the connecting airports; the
    rest is null without one. Each airport pair is solved once however many
    requests ask for it, so the joins grow with the route network, not with the
    number of requests or flights.
    """
    asked = unknown_route_requests(tasks, flights).select("_id", "Origin", "Dest")
    routes = (route_distances(flights)
              .select("Origin", "Dest", F.floor(F.col("Distance") + 0.5).cast("long").alias("miles")))
    first = routes.select("Origin", F.col("Dest").alias("via"), F.col("miles").alias("first_miles"))
    second = routes.select(F.col("Origin").alias("via"), "Dest", F.col("miles").alias("second_miles"))
    stop = F.struct((F.col("first_miles") + F.col("second_miles")).alias("miles"), "via", "first_miles", "second_miles")
    best = (asked.select("Origin", "Dest").distinct().join(first, "Origin").join(second, ["via", "Dest"])
            .groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("options"), F.min(stop).alias("best")))
    return (asked.join(best, ["Origin", "Dest"], "left")
            .select("_id", "Origin", "Dest", F.coalesce("options", F.lit(0)).cast("long").alias("options"),
                    "best.via", "best.first_miles", "best.second_miles"))
