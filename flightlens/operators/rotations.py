"""Delays that an airplane carries from one leg to the next.

The input is a table of rotation legs: on-time records with a unique
``record_id`` of airplanes that usually leave from where they last arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.time import at_clock, next_day_if_before, parse_flight_date, utc_date
from flightlens.session import checkpoint_root


def timed_legs(legs: DataFrame) -> DataFrame:
    """Legs with their scheduled times ``dep`` and ``arr`` (UTC); NaN delays become null."""
    date = parse_flight_date("FlightDate")
    dep = at_clock(date, "CRSDepTime")
    return legs.select(
        "record_id", "TailNum", "Origin", "Dest", "Cancelled",
        F.nanvl("ArrDelay", F.lit(None)).alias("ArrDelay"),
        F.nanvl("LateAircraftDelay", F.lit(None)).alias("late_min"),
        dep.alias("dep"), next_day_if_before(at_clock(date, "CRSArrTime"), dep).alias("arr"))


def latest_arrivals(legs: DataFrame) -> DataFrame:
    """(record_id, previous): for each late leg, the same airplane's last arrival scheduled before it leaves.

    Arrivals and departures are put on one time line per airplane and cut into
    days. A running maximum finds the arrival within the day; where the day has
    none yet, the latest one of the earlier days is carried over. No task so
    sorts more than one airplane's day of legs, however long the history is.
    """
    arrival = F.struct("arr", "record_id", "ArrDelay", "Dest")
    known = legs.where(F.col("TailNum").isNotNull())
    arrivals = (known.where((F.col("Cancelled") == 0) & F.col("arr").isNotNull())
                .select("TailNum", F.col("arr").alias("at"), F.lit(1).alias("kind"),
                        F.lit(None).cast("long").alias("record_id"), arrival.alias("arrival")))
    departures = (known.where((F.col("late_min") > 0) & F.col("dep").isNotNull())
                  .select("TailNum", F.col("dep").alias("at"), F.lit(0).alias("kind"), "record_id",
                          F.lit(None).cast(arrivals.schema["arrival"].dataType).alias("arrival")))
    line = arrivals.unionByName(departures).withColumn("day", utc_date("at"))
    # A departure sorts before the arrivals of its minute, so only earlier ones count.
    so_far = Window.partitionBy("TailNum", "day").orderBy("at", "kind")
    within = line.withColumn("same_day", F.max("arrival").over(so_far)).where("kind = 0")
    earlier_days = Window.partitionBy("TailNum").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (line.groupBy("TailNum", "day").agg(F.max("arrival").alias("last"))
               .select("TailNum", "day", F.max("last").over(earlier_days).alias("carried")))
    return (within.join(carried, ["TailNum", "day"])
            .select("record_id", F.coalesce("same_day", "carried").alias("previous")))


def late_aircraft_attribution(legs: DataFrame) -> DataFrame:
    """Minutes of each leg's late-aircraft delay that the previous leg and the turnaround explain.

    One row per record with late-aircraft minutes. What the previous leg's
    arrival delay leaves after the scheduled turnaround is explained, at most
    the minutes recorded; nothing is when that leg is unknown, ended at
    another airport or has no arrival delay.
    """
    timed = timed_legs(legs)
    previous = F.col("previous")
    turnaround = F.floor((F.unix_seconds("dep") - F.unix_seconds(previous["arr"])) / 60)
    late = (timed.where("late_min > 0").join(latest_arrivals(timed), "record_id", "left")
            .select("record_id", "late_min", previous["record_id"].alias("previous_id"),
                    previous["ArrDelay"].alias("previous_delay"), turnaround.alias("turnaround_min"),
                    (previous["Dest"] == F.col("Origin")).alias("connects")))
    left_over = F.least("late_min", F.greatest(F.lit(0.0), F.col("previous_delay") - F.col("turnaround_min")))
    explained = F.when(F.col("connects") & F.col("previous_delay").isNotNull(), left_over).otherwise(0.0)
    return late.withColumn("explained_min", explained).drop("connects")


def chain_starts(links: DataFrame) -> DataFrame:
    """Follow (record_id, up) links to their ends: adds ``start`` and ``steps``.

    Each round doubles the distance every leg looks back, so a chain of n legs
    takes about log2(n) joins. Rounds are checkpointed, which keeps the plan
    short and survives the loss of an executor.
    """
    checkpoint_root(links.sparkSession)
    reach = links.select("record_id", F.col("up").alias("start"), F.lit(1).alias("steps")).checkpoint()
    while True:
        further = reach.select(F.col("record_id").alias("start"), F.col("start").alias("_start"),
                               F.col("steps").alias("_steps"))
        reach = (reach.join(further, "start", "left")
                 .select("record_id", F.coalesce("_start", "start").alias("start"),
                         (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
                         F.col("_start").isNotNull().alias("moved"))
                 .checkpoint())
        if reach.where("moved").isEmpty():
            return reach.drop("moved")


def trace_delay_chains(legs: DataFrame) -> DataFrame:
    """One row per leg whose lateness later legs inherited, with what it cost them.

    A leg inherits from its previous leg when part of its late-aircraft delay
    is explained by it. Followers inherit from the start directly or through
    other legs, also past midnight.
    """
    checkpoint_root(legs.sparkSession)
    inherited = (late_aircraft_attribution(legs).where("explained_min > 0")
                 .select("record_id", F.col("previous_id").alias("up"), "explained_min").checkpoint())
    followers = (chain_starts(inherited).join(inherited.drop("up"), "record_id")
                 .join(legs.select("record_id", "Dest"), "record_id"))
    chains = (followers.groupBy(F.col("start").alias("record_id"))
              .agg(F.count(F.lit(1)).alias("legs"), F.count_distinct("Dest").alias("airports"),
                   F.sum("explained_min").alias("inherited_min"), F.max("steps").alias("depth")))
    return (legs.select("record_id", "TailNum", "ArrDelay").join(chains, "record_id")
            .select("record_id", "TailNum", "ArrDelay", "legs", "airports", "inherited_min", "depth"))
