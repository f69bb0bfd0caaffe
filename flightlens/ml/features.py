"""Training features derived from raw on-time records.

``training_rows`` gives the 13-column feature table: flights whose departure
and arrival delays are known and whose date parses, with typed dates,
scheduled UTC timestamps and calendar fields. Every step is a column
expression, so the whole extraction runs in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.time import at_clock, calendar_fields, next_day_if_before, parse_flight_date

FEATURE_COLUMNS = ["FlightNum", "FlightDate", "DayOfWeek", "DayOfMonth", "DayOfYear", "Carrier",
                   "Origin", "Dest", "Distance", "DepDelay", "ArrDelay", "CRSDepTime", "CRSArrTime"]

# Declared schema of the exported feature table.
FEATURE_SCHEMA = (
    "FlightNum STRING, FlightDate DATE, DayOfWeek INT, DayOfMonth INT, DayOfYear INT, "
    "Carrier STRING, Origin STRING, Dest STRING, Distance DOUBLE, DepDelay DOUBLE, "
    "ArrDelay DOUBLE, CRSDepTime TIMESTAMP, CRSArrTime TIMESTAMP"
)

FEATURE_ORDER = ["DayOfYear", "Carrier", "Origin", "Dest", "FlightNum", "CRSDepTime", "CRSArrTime"]

# Raw flight columns a feature row is computed from; equal raw values give an
# equal feature row, so hashing these identifies the row without parsing it.
RAW_FEATURE_COLUMNS = ["FlightNum", "FlightDate", "Carrier", "Origin", "Dest", "Distance", "DepDelay",
                       "ArrDelay", "CRSDepTime", "CRSArrTime"]

# Rows of a partition that a fit passes over.
ROWS_PER_TASK = 250_000


def training_rows(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The feature table: one row per usable flight, duplicates kept, no sampling.

    ``keep`` names raw columns to carry along.
    """
    date = parse_flight_date("FlightDate")
    known = (flights.where(F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull())
             .select("FlightNum", date.alias("FlightDate"), "Carrier", "Origin", "Dest", "Distance",
                     "DepDelay", "ArrDelay", "CRSDepTime", "CRSArrTime", *keep)
             .where(F.col("FlightDate").isNotNull()))
    cal = calendar_fields("FlightDate")
    dep = at_clock("FlightDate", "CRSDepTime")
    arr = at_clock("FlightDate", "CRSArrTime")
    return known.select(
        "FlightNum", "FlightDate",
        cal["DayOfWeek"].alias("DayOfWeek"), cal["DayOfMonth"].alias("DayOfMonth"),
        cal["DayOfYear"].alias("DayOfYear"),
        "Carrier", "Origin", "Dest", "Distance", "DepDelay", "ArrDelay",
        dep.alias("CRSDepTime"),
        next_day_if_before(arr, dep).alias("CRSArrTime"),
        *keep,
    )


def sort_features(features: DataFrame) -> DataFrame:
    """Rows in the export order; a range-partitioned sort, so it spreads over the cluster."""
    return features.orderBy(*[F.col(c).asc_nulls_first() for c in FEATURE_ORDER])


def hash_fraction(seed: int, cols: list[str]) -> Column:
    """A number in [0, 1) from a seeded hash of the given columns.

    It depends only on the row's values and the seed, never on partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 32)) / F.lit(float(1 << 32))


def sample_seeded(df: DataFrame, fraction: float, seed: int, cols: list[str] | None = None) -> DataFrame:
    """Keep each row when the seeded hash of ``cols`` (default: all columns) falls below ``fraction``.

    Unlike ``DataFrame.sample`` the result does not depend on how the input is
    partitioned, so a rerun on a resized cluster draws the same sample. Exact
    copies of a row share a hash and are kept or dropped together.
    """
    return df.where(hash_fraction(seed, cols or df.columns) < fraction)


def split_seeded(df: DataFrame, test_fraction: float, seed: int,
                 cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """A repeatable (train, test) split by the seeded hash of ``cols`` (default: all columns)."""
    u = hash_fraction(seed, cols or df.columns)
    return df.where(u >= test_fraction), df.where(u < test_fraction)


def sample_training_rows(flights: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Feature rows of a seeded sample of flights.

    Sampling the raw rows by the hash of the columns a feature row is made
    from keeps the same rows as sampling the feature rows, and lets the
    filter run on the scan before any parsing.
    """
    return training_rows(sample_seeded(flights, fraction, seed, RAW_FEATURE_COLUMNS))


def split_training_rows(flights: DataFrame, test_fraction: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Feature rows split (train, test) by the seeded hash of their raw columns."""
    train, test = split_seeded(flights, test_fraction, seed, RAW_FEATURE_COLUMNS)
    return training_rows(train), training_rows(test)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows evenly over the cluster, at most about ``ROWS_PER_TASK`` to a partition.

    Iterative fits pass over their input many times; a few large input files
    would otherwise keep most cores idle on every pass, and a partition for each core would
    grow with the input. Rows are dealt by their content, so the number of input files
    does not change a fitted model. The rows are counted first.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, F.xxhash64(*df.columns))
