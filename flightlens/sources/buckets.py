"""Day buckets and the keyed result store on shared storage.

A bucketed table holds each day's rows in a folder of its own, which a manifest
names. Replacing days writes new folders first and switches the manifest last, so
a job killed on the way leaves the old days readable, and other days are never
touched. Readers open only the folders of the days they want.

The keyed store is such a table with a key column: an upsert merges the stored
rows of the days it touches that the new rows do not replace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.session import checkpoint_root
from flightlens.sources.manifest import Manifest


class ChangedMeanwhile(Exception):
    """Another job has replaced a day since it was read."""


def day_text(day) -> str:
    """ISO date text of a date, or of the date part of ISO text (a full timestamp is cut)."""
    if isinstance(day, dt.datetime):
        return day.date().isoformat()
    if isinstance(day, dt.date):
        return day.isoformat()
    return dt.date.fromisoformat(str(day).strip()[:10]).isoformat()


def day_path(base: str, day) -> str:
    return f"{base.rstrip('/')}/day={day_text(day)}"


def write_day(df: DataFrame, base: str, day, fmt: str = "parquet") -> None:
    """Replace the bucket of one day with ``df``, even when ``df`` has no rows."""
    write_days(df.withColumn("day", F.lit(day_text(day)).cast("date")), base, [day], fmt)


def read_days(spark: SparkSession, base: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All buckets of a table, with ``day`` as a DATE column (declare it in ``schema``)."""
    table = Manifest(spark, base)
    return table.load(list(table.read().values()), schema, fmt)


def read_day(spark: SparkSession, base: str, day, schema: str, fmt: str = "parquet") -> DataFrame:
    """One day's bucket; no other folder is opened."""
    table = Manifest(spark, base)
    found = table.read().get(day_text(day))
    return table.load([found] if found else [], schema, fmt).where(F.col("day") == F.lit(day_text(day)).cast("date"))


def _written(table: Manifest, df: DataFrame, days: set[str], fmt: str = "parquet") -> dict[str, str | None]:
    """Write rows to new folders; for each of ``days`` its folder, or None if it has no rows."""
    folder = table.write(df, fmt, by="day")
    found = {name.removeprefix("day=") for name in table.parts(folder)}
    if found - days:
        raise ValueError(f"rows outside the days to replace: {sorted(found - days)[:5]}")
    return {d: f"{folder}/day={d}" if d in found else None for d in days}


def _switched(state: dict, days: dict[str, str | None]) -> dict:
    return {d: folder for d, folder in {**state, **days}.items() if folder}


def write_days(df: DataFrame, base: str, days: list, fmt: str = "parquet") -> None:
    """Replace exactly the buckets of ``days``, all at once: those without rows are emptied."""
    table = Manifest(df.sparkSession, base)
    written = _written(table, df, {day_text(d) for d in days}, fmt)
    table.change(lambda state: _switched(state, written))


def upsert_by_key(new_rows: DataFrame, base: str, key: str) -> None:
    """Upsert rows (with a ``day`` column) into the keyed store at ``base``.

    Within each day touched, a new row replaces the stored row with the same
    key; stored rows of other keys stay. Days not touched are neither read nor
    written. Each key is expected to belong to one day. If another job replaces
    one of the days meanwhile, its rows are merged too.
    """
    checkpoint_root(new_rows.sparkSession)
    new_rows = new_rows.checkpoint()
    days = {day_text(r[0]) for r in new_rows.select("day").distinct().collect()}
    table = Manifest(new_rows.sparkSession, base)
    while days:
        before = table.read()
        stored = table.load([before[d] for d in sorted(days) if d in before], new_rows.schema)
        written = _written(table, new_rows.unionByName(stored.join(new_rows.select(key), key, "left_anti")), days)

        def switch(state: dict) -> dict:
            if any(state.get(d) != before.get(d) for d in days):
                raise ChangedMeanwhile
            return _switched(state, written)

        try:
            table.change(switch)
        except ChangedMeanwhile:
            continue
        return
