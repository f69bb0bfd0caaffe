"""Date, timestamp and clock expressions.

All results are computed from epoch arithmetic, so they do not depend on the
session time zone: a date plus a clock gives that wall time in UTC, and the
"UTC date" of an instant is its day since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.util import as_col

# Plain calendar date: exactly four, two and two digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO 8601 date-time with optional seconds, fraction and zone.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
# The zone suffix of an ISO 8601 date-time.
ISO_ZONE_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# A scheduled or actual clock: one to four digits, read as HHMM after padding.
CLOCK_PATTERN = r"^[0-9]{1,4}$"

SECONDS_PER_DAY = 86400


def parse_iso_timestamp(text) -> Column:
    """ISO 8601 text to a timestamp; no zone means UTC; anything else is null."""
    s = as_col(text)
    zoned = F.when(s.rlike(ISO_ZONE_PATTERN), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def parse_date_text(text) -> Column:
    """A ``YYYY-MM-DD`` text that names a real calendar date, else null."""
    s = as_col(text)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def parse_flight_date(text) -> Column:
    """A stored flight date: ``YYYY-MM-DD``, or an ISO timestamp taken as its UTC date."""
    s = as_col(text)
    return F.coalesce(parse_date_text(s), utc_date(parse_iso_timestamp(s)))


def clock_minutes(clock) -> Column:
    """Minutes after midnight of an ``HHMM`` clock.

    The text is left-padded with zeros to four digits; ``2400`` means 23:59 of
    the same day; other hours above 23, minutes above 59, non-digits and null
    give null.
    """
    c = as_col(clock)
    padded = F.lpad(c, 4, "0")
    hours = F.substring(padded, 1, 2).try_cast("int")
    minutes = F.substring(padded, 3, 2).try_cast("int")
    valid = c.rlike(CLOCK_PATTERN)
    return (F.when(valid & (padded == "2400"), F.lit(23 * 60 + 59))
            .when(valid & (hours <= 23) & (minutes <= 59), hours * 60 + minutes))


def at_clock(date, clock) -> Column:
    """The UTC timestamp of a date plus an ``HHMM`` clock, with no zone shift."""
    seconds = F.unix_date(as_col(date)).cast("long") * SECONDS_PER_DAY + clock_minutes(clock) * 60
    return F.timestamp_seconds(seconds)


def next_day_if_before(arrival, departure) -> Column:
    """Move an arrival 24 hours later when it is strictly before the departure, in any session time zone."""
    arr, dep = as_col(arrival), as_col(departure)
    later = F.timestamp_micros(F.unix_micros(arr) + SECONDS_PER_DAY * 1_000_000)
    return F.when(arr < dep, later).otherwise(arr)


def is_overnight(arrival, departure) -> Column:
    """True when the arrival clock lies strictly before the departure; null if either is null."""
    return as_col(arrival) < as_col(departure)


def day_of_week_iso(date) -> Column:
    """Day of week with Monday = 1 and Sunday = 7."""
    return F.weekday(as_col(date)) + 1


def calendar_fields(date, prefix: str = "") -> dict[str, Column]:
    """Day of year, month and (ISO) week of a date, keyed by column name."""
    d = as_col(date)
    return {
        f"{prefix}DayOfYear": F.dayofyear(d),
        f"{prefix}DayOfMonth": F.dayofmonth(d),
        f"{prefix}DayOfWeek": day_of_week_iso(d),
    }


def midnight(date) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(as_col(date)).cast("long") * SECONDS_PER_DAY)


def day_bounds(iso_date: str) -> tuple[Column, Column]:
    """Half-open UTC bounds [D, D+1) of a day given as ISO text.

    A full timestamp argument is cut to its date.
    """
    day = iso_date.strip()[:10]
    date = F.lit(day).cast("date")
    return midnight(date), midnight(F.date_add(date, 1))
