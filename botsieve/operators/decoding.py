"""Serialize log lines as enveloped records, and deserialize records into typed, validated clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_seconds,
    to_json,
    try_validate_utf8,
    unix_seconds,
    when,
)

from botsieve.functions.epoch import LAST_SECOND_OF_YEAR_9999
from botsieve.functions.identifiers import deterministic_uuid
from botsieve.functions.json_text import (
    unquoted_integer_or_null,
    explode_json_fields,
    with_json_object,
)

LATENESS_S = 600

# Wire-format fields of a click and their JSON types, in serialization order.
WIRE_FIELDS = {
    "type": "string",
    "ip": "string",
    "event_time": "integer",
    "url": "string",
}

CLICK_TYPES = {
    "event_id": "string",
    "type": "string",
    "ip": "string",
    "url": "string",
    "event_time": "long",
}

_ENVELOPE_TYPE = "STRUCT<payload: STRING>"
_CLICK_TYPE = "STRUCT<type: STRING, ip: STRING, event_time: VARIANT, url: STRING>"
_CLICK_TYPE_WITHOUT_TIME = "STRUCT<type: STRING, ip: STRING, url: STRING>"


def wrap_envelope(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``record_value``: the raw, unvalidated line in a schema-and-payload envelope."""
    schema = struct(lit("string").alias("type"), lit(False).alias("optional"))
    envelope = to_json(struct(schema.alias("schema"), col("line").alias("payload")))
    return lines.withColumn("record_value", envelope.cast("binary")).drop("line")


def unwrap_envelope(records: DataFrame) -> DataFrame:
    """Extract ``payload`` from ``record_value``; null unless the value is a valid UTF-8 envelope with a payload."""
    envelope_json = try_validate_utf8(col("record_value").cast("string"))
    unwrapped = with_json_object(records, "_envelope", envelope_json, _ENVELOPE_TYPE)
    return unwrapped.withColumn("payload", col("_envelope.payload")).drop("_envelope")


def parse_clicks(df: DataFrame, json_col: str = "payload") -> DataFrame:
    """Parse ``json_col`` into the wire fields, and set ``is_malformed`` unless it is a single complete JSON object.

    Unknown fields are ignored. Missing fields are null, as is an ``event_time`` that is not an unquoted integer.
    """
    click = col("_click")
    fallback = col("_timeless")
    parsed = with_json_object(df, "_click", col(json_col), _CLICK_TYPE)
    # VARIANT rejects objects with duplicate keys, which are valid JSON. Reparse failed rows without the VARIANT field.
    parsed = with_json_object(
        parsed,
        "_timeless",
        when(click.isNull(), col(json_col)),
        _CLICK_TYPE_WITHOUT_TIME,
    )
    fields = {
        name: (
            unquoted_integer_or_null(click[name])
            if name == "event_time"
            else coalesce(click[name], fallback[name])
        )
        for name in WIRE_FIELDS
    }
    is_malformed = click.isNull() & fallback.isNull()
    return parsed.withColumns({**fields, "is_malformed": is_malformed}).drop(
        "_click", "_timeless"
    )


def with_event_datetime(clicks: DataFrame) -> DataFrame:
    """Add ``datetime``, which is ``event_time`` as a timestamp; null outside the years 1970 to 9999."""
    is_in_range = col("event_time").between(0, LAST_SECOND_OF_YEAR_9999)
    return clicks.withColumn(
        "datetime", when(is_in_range, timestamp_seconds("event_time"))
    )


def with_event_id(
    records: DataFrame, key_cols: Sequence[str], source: str = ""
) -> DataFrame:
    """Add ``event_id``, a deterministic UUID of ``source`` and the ``key_cols`` that locate a record within it.

    The payload is excluded because clicks with identical content are separate events. A replayed record gets the
    same ID, which makes writes idempotent.
    """
    return records.withColumn("event_id", deterministic_uuid(lit(source), *key_cols))


def conform_clicks(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns of a table or stream, followed by its fields cast to the click schema.

    Values that cannot be cast and fields missing from ``df`` become null.
    """
    fields = [
        (col(name) if name in df.columns else lit(None)).try_cast(data_type).alias(name)
        for name, data_type in CLICK_TYPES.items()
    ]
    return with_event_datetime(df.select(*keep, *fields))


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``payload``, the click's wire fields and ``is_malformed`` to topic records."""
    return parse_clicks(unwrap_envelope(records))


def is_on_time(arrival_col: str, lateness_s: int = LATENESS_S) -> Column:
    """Return whether ``event_time`` is within ``lateness_s`` seconds of the arrival time, in either direction."""
    arrival_s = unix_seconds(arrival_col)
    return col("event_time").between(arrival_s - lateness_s, arrival_s + lateness_s)


def is_valid_click(
    arrival_col: str, lateness_s: int = LATENESS_S, backlog: bool = False
) -> Column:
    """Return whether the streaming jobs accept a row as a click: it has an IP and is on time. Never null.

    In a ``backlog``, arrival time does not indicate lateness, so any event time from the Unix epoch up to
    ``lateness_s`` after arrival is accepted.
    """
    is_in_range = col("event_time").between(0, unix_seconds(arrival_col) + lateness_s)
    return coalesce(
        col("ip").isNotNull()
        & (is_in_range if backlog else is_on_time(arrival_col, lateness_s)),
        lit(False),
    )


def rejection_reason(lateness_s: int = LATENESS_S) -> Column:
    """Return the first validation failure for a decoded record, or null if the record is valid."""
    arrival_s = unix_seconds("appended_at")
    return (
        when(col("payload").isNull(), "no_payload")
        .when(col("is_malformed"), "bad_payload")
        .when(col("ip").isNull(), "no_ip")
        .when(col("event_time").isNull(), "no_event_time")
        .when(col("event_time") < arrival_s - lateness_s, "late")
        .when(col("event_time") > arrival_s + lateness_s, "future")
    )


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Report how often and when each top-level field name and JSON type was seen, and whether it is expected."""
    observed_field = array("field_name", "json_type")
    expected_fields = [
        lit([name, json_type]) for name, json_type in WIRE_FIELDS.items()
    ]
    return (
        explode_json_fields(lines.select("appended_at", "line"), col("line"))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("line_count"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("is_expected", observed_field.isin(*expected_fields))
    )
