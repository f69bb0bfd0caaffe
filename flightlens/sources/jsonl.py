"""JSON Lines readers and writers.

Timestamps are written in UTC with six fraction digits, so a value survives a
round trip to the microsecond; null fields are left out, as JSON Lines
exporters usually do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.messages import JSON_TIMESTAMP_FORMAT

_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd", "timeZone": "UTC"}


def write_jsonl(df: DataFrame, path: str, compression: str | None = None,
                single_file: bool = False) -> None:
    """Write ``df`` as JSON Lines, replacing an earlier export at ``path``.

    Executors write and compress their own parts in parallel; ``single_file``
    merges to one part and is meant for small lookups only.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(**_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Plain or compressed JSON Lines with a fixed schema: missing fields are null, extra ones ignored."""
    return spark.read.schema(schema).options(**_OPTIONS).json(path)


def read_json_variants(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines whose schema isn't known: each line as one VARIANT in column ``line``.

    Fields are taken out and typed by who reads them, so the files are read once and an
    empty export needs no care.
    """
    return spark.read.option("singleVariantColumn", "line").json(path)
