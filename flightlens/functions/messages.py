"""Decoding and encoding of request and response messages.

A message value is UTF-8 JSON. It is parsed once into a VARIANT, which keeps
JSON types, so a quoted ``"5.0"`` is told apart from the number ``5.0``
without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.time import DATE_PATTERN, parse_date_text, parse_iso_timestamp

# Reject reasons, in the order they are checked.
REASONS = ["not_json", "not_object", "missing_uuid", "missing_field", "bad_date", "bad_delay",
           "missing_distance"]

# Fields of a decoded request, with their types after decoding.
DECODED_COLUMNS = ["uuid", "Timestamp", "Carrier", "FlightDate", "FlightNum", "Origin", "Dest",
                   "DepDelay", "Distance"]

def _field(name: str, typ: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{name}', '{typ}')")


def _field_type(name: str) -> Column:
    return F.expr(f"schema_of_variant(try_variant_get(_v, '$.{name}', 'variant'))")


def is_number(name: str) -> Column:
    """True when the field is a JSON number; false when absent, null or any other type."""
    t = _field_type(name)
    numeric = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return F.coalesce(numeric, F.lit(False))


def _non_empty_string(name: str) -> Column:
    """True when the field is a JSON string with at least one character."""
    return F.coalesce((_field_type(name) == "STRING") & (F.length(_field(name, "string")) > 0),
                      F.lit(False))


def decode_requests(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded request fields and a reject ``reason`` (null when valid).

    Decoded fields are filled for valid rows only. Nothing here can raise on a
    bad message, so a stream never stops on one. The broker's ``timestamp`` is
    renamed ``broker_time``, because Spark resolves names without regard to
    case and the message carries its own ``Timestamp``.
    """
    if "timestamp" in messages.columns:
        messages = messages.withColumnRenamed("timestamp", "broker_time")
    # Bytes that are not valid UTF-8 are not JSON text, whatever they contain.
    # The parser ignores text after a value. Inside an array with a mark behind it, such text moves the mark.
    # Exploding one element keeps later steps from copying the expression that made it.
    whole = F.expr(f"CASE WHEN is_valid_utf8(CAST(`{value}` AS STRING)) "
                   f"THEN try_parse_json(concat('[', CAST(`{value}` AS STRING), ',7]')) END")
    parsed = (messages.withColumn("_a", F.explode(F.array(whole)))
              .withColumn("_v", F.explode(F.array(F.expr(
                  "CASE WHEN try_variant_get(_a, '$[1]', 'int') = 7 "
                  "AND try_variant_get(_a, '$[2]', 'variant') IS NULL "
                  "THEN try_variant_get(_a, '$[0]', 'variant') END"))))
              .drop("_a"))
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    date_text = _field("FlightDate", "string")
    reason = (
        F.when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(~_non_empty_string("UUID"), F.lit("missing_uuid"))
        .when(~(_non_empty_string("Carrier") & _non_empty_string("Origin")
                & _non_empty_string("Dest"))
              | _field("FlightDate", "variant").isNull(), F.lit("missing_field"))
        .when(~F.coalesce(date_text.rlike(DATE_PATTERN)
                          & parse_date_text(date_text).isNotNull()
                          & (_field_type("FlightDate") == "STRING"), F.lit(False)),
              F.lit("bad_date"))
        .when(~is_number("DepDelay"), F.lit("bad_delay"))
        .when(~is_number("Distance"), F.lit("missing_distance"))
    )
    with_reason = parsed.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return (with_reason
            .withColumn("uuid", keep(_field("UUID", "string")))
            .withColumn("Timestamp", keep(parse_iso_timestamp(_field("Timestamp", "string"))))
            .withColumn("Carrier", keep(_field("Carrier", "string")))
            .withColumn("FlightDate", keep(parse_date_text(date_text)))
            .withColumn("FlightNum", keep(_field("FlightNum", "string")))
            .withColumn("Origin", keep(_field("Origin", "string")))
            .withColumn("Dest", keep(_field("Dest", "string")))
            .withColumn("DepDelay", keep(_field("DepDelay", "double")))
            .withColumn("Distance", keep(_field("Distance", "double")))
            .withColumn("_uuid_any", F.when(is_object & _non_empty_string("UUID"),
                                            _field("UUID", "string")))
            .drop("_v"))


def variant_field(name: str, typ: str, column: str) -> Column:
    """A field of a VARIANT column, null if it is missing or of another kind."""
    return F.try_variant_get(F.col(column), f"$.{name}", typ).alias(name)


# Timestamp format with six fraction digits and no zone: values are UTC.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_json(cols: list[str], keep_nulls: bool) -> Column:
    """A JSON object of the given columns, timestamps in UTC with microseconds.

    With ``keep_nulls`` null fields are written as JSON null; otherwise they
    are left out.
    """
    return F.to_json(F.struct(*cols), {
        "timestampFormat": JSON_TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "dateFormat": "yyyy-MM-dd",
        "ignoreNullFields": "false" if keep_nulls else "true",
    })
