"""Summaries of the on-time records: routes, carriers, months, airports and airplanes.

Each function takes the raw flights table (and dimensions where needed) and
returns an aggregate. All of them aggregate with partial (map-side) combining,
so a hub airport or a dominant carrier never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.delay import delay_class
from flightlens.functions.time import at_clock, calendar_fields, is_overnight, \
    next_day_if_before, parse_flight_date
from flightlens.session import checkpoint_root

# Rows that a task compares with each other to find exact copies.
DISTINCT_ROWS = 500_000
# Most row hashes, of 8 bytes each, that are sent whole to every executor.
MAX_BROADCAST_HASHES = 2_000_000


def route_distances(flights: DataFrame) -> DataFrame:
    """Mean distance of each directed (Origin, Dest) pair with a known distance."""
    return (flights.where(F.col("Distance").isNotNull())
            .groupBy("Origin", "Dest")
            .agg(F.avg("Distance").alias("Distance")))


def route_distance_sums(flights: DataFrame) -> DataFrame:
    """Sum and number of known distances per month (``year-month``) and directed route, for lookups kept up month by month."""
    return (flights.where(F.col("Distance").isNotNull())
            .groupBy(F.concat_ws("-", "Year", "Month").alias("month"), "Origin", "Dest")
            .agg(F.sum("Distance").alias("total"), F.count(F.lit(1)).alias("n")))


def merged_distances(sums: DataFrame) -> DataFrame:
    """Mean distance of each directed route from its monthly sums."""
    return (sums.groupBy("Origin", "Dest")
            .agg((F.sum("total") / F.sum("n")).alias("Distance")))


def routes_by_distance(routes: DataFrame, k: int | None = 10, descending: bool = True) -> DataFrame:
    """Routes ranked by distance; ties by Origin then Dest; optionally the first ``k``.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by one small
    merge, so no full sort happens.
    """
    dist = F.col("Distance").desc() if descending else F.col("Distance").asc()
    order = [dist, F.col("Origin").asc(), F.col("Dest").asc()]
    ranked = routes.orderBy(*order)
    if k is not None:
        ranked = ranked.limit(k)
        # The window runs over at most k rows.
        return (ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
                .select("rank", "Origin", "Dest", "Distance"))
    return ranked


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Volume, mean arrival delay, share of late arrivals and cancellations per route."""
    arrived = F.count("ArrDelay")
    return (flights.groupBy("Origin", "Dest")
            .agg(F.count(F.lit(1)).alias("flights"),
                 arrived.alias("arrived"),
                 F.avg("ArrDelay").alias("mean_arr_delay"),
                 (F.count_if(F.col("ArrDelay") >= 15) / F.when(arrived > 0, arrived))
                 .alias("late_share"),
                 F.count_if(F.col("Cancelled") == 1).alias("cancelled")))


def route_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per route.

    ``percentile_approx`` keeps a bounded sketch per group, so a hub route costs
    the same memory as a small one; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("ArrDelay", [0.5, 0.9], accuracy)
    return (flights.where(F.col("ArrDelay").isNotNull())
            .groupBy("Origin", "Dest")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("Origin", "Dest", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def route_distance_conflicts(flights: DataFrame) -> DataFrame:
    """Routes whose recorded distance differs between flights, with the modal value."""
    per_value = (flights.where(F.col("Distance").isNotNull())
                 .groupBy("Origin", "Dest", "Distance")
                 .agg(F.count(F.lit(1)).alias("rows")))
    return (per_value.groupBy("Origin", "Dest")
            .agg(F.min("Distance").alias("min_distance"),
                 F.max("Distance").alias("max_distance"),
                 F.count(F.lit(1)).alias("values"),
                 F.sum("rows").alias("flights"),
                 # most rows first, then the smaller value
                 F.max_by("Distance", F.struct(F.col("rows"), -F.col("Distance")))
                 .alias("modal_distance"))
            .where(F.col("values") >= 2))


def carrier_monthly_delay_classes(flights: DataFrame) -> DataFrame:
    """Flights per carrier, month and arrival delay class, with the class's share."""
    counts = (flights.where(F.col("ArrDelay").isNotNull())
              .groupBy("Carrier", "Year", "Month",
                       delay_class("ArrDelay").alias("ArrDelayBucket"))
              .agg(F.count(F.lit(1)).alias("flights")))
    # At most four rows per carrier-month, so the window is cheap.
    month = Window.partitionBy("Carrier", "Year", "Month")
    return counts.withColumn("share", F.col("flights") / F.sum("flights").over(month))


def arrival_delay_buckets(flights: DataFrame) -> DataFrame:
    """Flights per arrival delay class; null delays form their own row."""
    return (flights.groupBy(delay_class("ArrDelay").alias("ArrDelayBucket"))
            .agg(F.count(F.lit(1)).alias("flights")))


def cancellation_summary(flights: DataFrame) -> DataFrame:
    """Scheduled, cancelled and diverted flights per carrier and month."""
    return (flights.groupBy("Carrier", "Year", "Month")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
                 F.count_if(F.col("Diverted") == 1).alias("diverted"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("flights")))


def flights_by_month(flights: DataFrame) -> DataFrame:
    """Flights per stored (Year, Month), in calendar order."""
    return (flights.groupBy("Year", "Month")
            .agg(F.count(F.lit(1)).alias("total_flights"))
            .orderBy("Year", "Month"))


def schedule_timestamps(flights: DataFrame) -> DataFrame:
    """Scheduled departure and arrival as UTC timestamps, overnight arrivals moved a day."""
    date = parse_flight_date("FlightDate")
    dep = at_clock(date, "CRSDepTime")
    arr = at_clock(date, "CRSArrTime")
    return (flights.select("FlightDate", "CRSDepTime", "CRSArrTime",
                           dep.alias("dep_ts"), arr.alias("_arr"))
            .select("FlightDate", "CRSDepTime", "CRSArrTime", "dep_ts",
                    next_day_if_before("_arr", "dep_ts").alias("arr_ts"),
                    is_overnight("_arr", "dep_ts").alias("overnight")))


def overnight_flights_by_route(flights: DataFrame) -> DataFrame:
    """Flights with both scheduled times per route, and how many of them arrive next day."""
    date = parse_flight_date("FlightDate")
    timed = (flights.select("Origin", "Dest",
                            at_clock(date, "CRSDepTime").alias("dep"),
                            at_clock(date, "CRSArrTime").alias("arr"))
             .where(F.col("dep").isNotNull() & F.col("arr").isNotNull()))
    return (timed.groupBy("Origin", "Dest")
            .agg(F.count(F.lit(1)).alias("scheduled"),
                 F.count_if(F.col("arr") < F.col("dep")).alias("overnight")))


def parse_flight_dates(flights: DataFrame) -> DataFrame:
    """Each distinct stored flight date text with the date it means and its calendar fields."""
    dates = flights.select("FlightDate").distinct()
    parsed = dates.withColumn("date", parse_flight_date("FlightDate"))
    cal = calendar_fields("date")
    return parsed.select("FlightDate", "date",
                         cal["DayOfYear"].alias("day_of_year"),
                         cal["DayOfMonth"].alias("day_of_month"),
                         cal["DayOfWeek"].alias("day_of_week"))


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and cancellations per airport and day.

    Each flight contributes one departure row and one arrival row; a flight
    whose Origin equals its Dest counts once as cancelled.
    """
    day = parse_flight_date("FlightDate")
    cancelled = (F.col("Cancelled") == 1).cast("long")
    ends = F.array(
        F.struct(F.col("Origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                 cancelled.alias("cx")),
        F.struct(F.col("Dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                 F.when(F.col("Dest") == F.col("Origin"), F.lit(0)).otherwise(cancelled)
                 .cast("long").alias("cx")),
    )
    exploded = (flights.select(day.alias("day"), "Origin", "Dest", "Cancelled")
                .where(F.col("day").isNotNull())
                .select("day", F.explode(ends).alias("e")))
    return (exploded.groupBy(F.col("e.airport").alias("airport"), "day")
            .agg(F.sum("e.dep").cast("long").alias("departures"),
                 F.sum("e.arr").cast("long").alias("arrivals"),
                 F.sum("e.cx").cast("long").alias("cancelled")))


def airplane_utilisation(flights: DataFrame) -> DataFrame:
    """Flights, flown legs, air minutes, distinct routes and carriers per airplane and month."""
    return (flights.where(F.col("TailNum").isNotNull())
            .groupBy("TailNum", "Year", "Month")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count("AirTime").alias("flown"),
                 F.coalesce(F.sum("AirTime"), F.lit(0.0)).alias("air_minutes"),
                 F.count_distinct(F.struct("Origin", "Dest")).alias("routes"),
                 F.count_distinct("Carrier").alias("carriers")))


def _tasks(df: DataFrame) -> int:
    """Tasks to deal the rows of ``df`` to, so that each compares about ``DISTINCT_ROWS``."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // DISTINCT_ROWS))


def duplicate_flight_records(flights: DataFrame) -> DataFrame:
    """Flight rows stored more than once, with their number of copies.

    Few rows have copies, so hashes that come more than once are looked for first, and only
    rows with such a hash are compared in full. If many rows have copies, all are dealt to
    small tasks instead. Grouping on every column treats nulls as equal, as exact-copy
    detection needs.
    """
    checkpoint_root(flights.sparkSession)
    tasks = _tasks(flights)
    rows = flights.withColumn("_hash", F.xxhash64(*flights.columns))
    repeated = (rows.select("_hash").repartition(tasks, "_hash").groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= 2).select("_hash").checkpoint())
    if repeated.count() <= MAX_BROADCAST_HASHES:
        compared = rows.join(F.broadcast(repeated), "_hash")
    else:
        compared = rows.repartition(tasks, "_hash")
    return (compared.groupBy("_hash", *flights.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("Carrier", "FlightDate", "FlightNum", "Origin", "Dest", "CRSDepTime", "copies"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed; nulls compare equal, nothing else changes.

    Rows are dealt before they are compared, about ``DISTINCT_ROWS`` to a task, so that each
    task holds its rows in memory. Comparing them where they lie would find few copies and
    write the rows to disk an extra time.
    """
    # Floating-point columns are left out: they are compared with -0.0 as 0.0, which would deal the rows again.
    exact = [c for c, t in df.dtypes if t in ("string", "int", "bigint", "date", "timestamp", "boolean")]
    if not exact:
        return df.distinct()
    return df.repartition(_tasks(df), *exact).distinct()


def null_audit(df: DataFrame) -> DataFrame:
    """Null count per column, listing only columns that have nulls, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.unpivot([], df.columns, "column", "nulls")
    return stacked.where(F.col("nulls") > 0)


def delay_histogram(flights: DataFrame, column: str = "WeatherDelay",
                    edges: tuple[float, ...] = (0, 15, 30, 60, 120, 240)) -> DataFrame:
    """Counts of a delay column in half-open bins, empty bins included, in edge order.

    One global aggregate computes every bin, so the table is read once and the
    result has exactly one row per bin.
    """
    if list(edges) != sorted(edges) or len(edges) < 1:
        raise ValueError("edges must be ascending")
    v = F.col(column)
    bins = []
    for lo, hi in zip(edges, edges[1:]):
        bins.append((f"{int(lo)}-{int(hi)}", (v >= lo) & (v < hi)))
    bins.append((f"{int(edges[-1])}+", v >= edges[-1]))
    counts = flights.where(v.isNotNull()).agg(
        *[F.count_if(cond).alias(f"b{i}") for i, (_, cond) in enumerate(bins)])
    pairs = ", ".join(f"'{label}', b{i}" for i, (label, _) in enumerate(bins))
    return counts.select(F.expr(f"stack({len(bins)}, {pairs}) AS (label, value)"))


def carrier_on_time_ranking(flights: DataFrame) -> DataFrame:
    """Carriers ranked per month by the share of arrivals less than 15 minutes late.

    Only flights with a known ArrDelay count. The ranking window runs per
    month over one row per carrier, after the aggregate.
    """
    monthly = (flights.where(F.col("ArrDelay").isNotNull())
               .groupBy("Year", "Month", "Carrier")
               .agg(F.count(F.lit(1)).alias("arrived"),
                    F.count_if(F.col("ArrDelay") < 15).alias("on_time"))
               .withColumn("on_time_share", F.col("on_time") / F.col("arrived")))
    month = Window.partitionBy("Year", "Month").orderBy(F.col("on_time_share").desc(), F.col("Carrier").asc())
    return monthly.withColumn("rank", F.rank().over(month).cast("int"))


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per route and month, with the change from the route's previous month.

    The previous month is the route's previous month with arrivals, whichever
    it is; the window runs per route over at most one row per month.
    """
    monthly = (flights.where(F.col("ArrDelay").isNotNull())
               .groupBy("Origin", "Dest", "Year", "Month")
               .agg(F.count(F.lit(1)).alias("arrived"), F.avg("ArrDelay").alias("mean_arr_delay")))
    route = Window.partitionBy("Origin", "Dest").orderBy("Year", "Month")
    return monthly.withColumn("change", F.col("mean_arr_delay") - F.lag("mean_arr_delay").over(route))


DELAY_CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Minutes of delay by cause per carrier and month, with each cause's share of the total.

    Causes are only recorded for late arrivals; null minutes count as 0.
    Shares are null when a carrier-month has no cause minutes.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in DELAY_CAUSES]
    monthly = (flights.groupBy("Carrier", "Year", "Month")
               .agg(F.count_if(F.coalesce(*[F.col(c) for c in DELAY_CAUSES]).isNotNull()).alias("delayed"), *sums))
    total = sum((F.col(c) for c in DELAY_CAUSES), F.lit(0.0))
    shares = [(F.col(c) / F.when(total > 0, total)).alias(f"{c}_share") for c in DELAY_CAUSES]
    return monthly.select("Carrier", "Year", "Month", "delayed", *DELAY_CAUSES, total.alias("total_minutes"),
                          *shares)


def consecutive_legs(flights: DataFrame) -> DataFrame:
    """Each scheduled leg paired with the same airplane's previous leg that day.

    Legs are ordered by scheduled departure within (TailNum, day). Cancelled
    legs and legs without a tail, date or both scheduled times are left out.
    What one airplane flies in a day is bounded by the clock, so a window over
    (TailNum, day) takes one shuffle and no large group.
    """
    date = parse_flight_date("FlightDate")
    dep = at_clock(date, "CRSDepTime")
    arr = next_day_if_before(at_clock(date, "CRSArrTime"), dep)
    legs = (flights.where(F.col("TailNum").isNotNull() & (F.col("Cancelled") != 1))
            .select("TailNum", "Carrier", "FlightNum", "Origin", "Dest", "Year", "Month", "DepDelay",
                    "ArrDelay", date.alias("day"), dep.alias("dep"), arr.alias("arr"))
            .where(F.col("day").isNotNull() & F.col("dep").isNotNull() & F.col("arr").isNotNull()))
    # The order covers every column a leg carries, so legs that tie on
    # schedule and route still have one previous leg whatever the partitioning.
    order = [F.col(c).asc_nulls_first() for c in ["dep", "arr", "Carrier", "FlightNum", "Origin", "Dest",
                                                  "DepDelay", "ArrDelay", "Year", "Month"]]
    of_day = Window.partitionBy("TailNum", "day").orderBy(*order)
    return (legs.withColumns({
        "leg": F.row_number().over(of_day),
        "prev_arr": F.lag("arr").over(of_day),
        "prev_dest": F.lag("Dest").over(of_day),
        "prev_arr_delay": F.lag("ArrDelay").over(of_day),
    }).where(F.col("leg") > 1))


def tail_turnarounds(flights: DataFrame) -> DataFrame:
    """Ground time between an airplane's consecutive scheduled legs on the same day.

    For each leg after the first of its airplane and day, turnaround_minutes
    is its scheduled departure minus the previous leg's scheduled arrival
    (negative when the schedule overlaps), and same_airport tells whether it
    leaves from where the previous leg arrived.
    """
    return consecutive_legs(flights).select(
        "TailNum", "day", F.col("leg").cast("int").alias("leg"), "Carrier", "FlightNum", "Origin", "Dest",
        ((F.unix_seconds("dep") - F.unix_seconds("prev_arr")) / 60).cast("long").alias("turnaround_minutes"),
        (F.col("Origin") == F.col("prev_dest")).alias("same_airport"))


def delay_propagation(flights: DataFrame) -> DataFrame:
    """How often a late arrival makes the airplane's next leg that day depart late, per carrier and month.

    Among legs that follow an earlier leg of the same airplane and day, with
    both the previous arrival delay and the departure delay known: after_late
    counts legs whose previous leg arrived 15 or more minutes late and
    late_after_late those of them that departed 15 or more minutes late;
    after_on_time and late_after_on_time do the same for previous legs under
    15 minutes late. The rates divide the second count by the first (null
    when the first is 0). Carrier, Year and Month are the later leg's.
    """
    pairs = consecutive_legs(flights).where(F.col("prev_arr_delay").isNotNull() & F.col("DepDelay").isNotNull())
    late_before = F.col("prev_arr_delay") >= 15
    late_now = F.col("DepDelay") >= 15
    counts = (pairs.groupBy("Carrier", "Year", "Month")
              .agg(F.count_if(late_before).alias("after_late"),
                   F.count_if(late_before & late_now).alias("late_after_late"),
                   F.count_if(~late_before).alias("after_on_time"),
                   F.count_if(~late_before & late_now).alias("late_after_on_time")))
    def rate(num: str, den: str) -> Column:
        return F.col(num) / F.when(F.col(den) > 0, F.col(den))

    return counts.select("*", rate("late_after_late", "after_late").alias("rate_after_late"),
                         rate("late_after_on_time", "after_on_time").alias("rate_after_on_time"))
