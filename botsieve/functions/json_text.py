"""Strict parsing of JSON objects.

``from_json`` is lenient: it accepts single quotes and ignores anything after the first value. Truncated or
concatenated log lines must not be accepted as clicks, so the text is parsed inside an array, between two sentinel
objects. The sentinels hold a random token unknown to producers, so input that closes the array or opens another one
fails the sentinel check. A single pass both extracts the fields and validates that the text is exactly one object.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    substr,
    when,
)
from pyspark.sql.types import DataType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRING_MARKER = "s"
_FRAME_MARKER = secrets.token_hex(8)


def with_json_object(
    df: DataFrame, output_col: str, text: Column, data_type: str
) -> DataFrame:
    """Add ``output_col`` with ``text`` parsed as a struct or map, or null if it is not exactly one JSON object."""
    element_type = DataType.fromDDL(data_type)
    is_struct = isinstance(element_type, StructType)
    element_type = (
        element_type.add("frame_mark", "string") if is_struct else element_type
    )
    sentinel = f'{{"frame_mark":"{_FRAME_MARKER}"}}'
    framed_json = concat(lit(f'{{"items":[{sentinel},'), text, lit(f",{sentinel}]}}"))
    parsed = from_json(
        framed_json,
        f"items ARRAY<{element_type.simpleString()}>, broken STRING",
        _STRICT_JSON_OPTIONS,
    )
    frame = col("_frame")
    opening, value, closing = (get(frame["items"], index) for index in range(3))
    has_sentinels = (opening["frame_mark"] == _FRAME_MARKER) & (
        closing["frame_mark"] == _FRAME_MARKER
    )
    is_valid = has_sentinels & frame["broken"].isNull() & (size(frame["items"]) == 3)
    # explode() blocks predicate pushdown, which would otherwise repeat the parse in every downstream filter.
    return (
        df.withColumn("_frame", explode(array(parsed)))
        .withColumn(
            output_col,
            when(is_valid, value.dropFields("frame_mark") if is_struct else value),
        )
        .drop("_frame")
    )


def unquoted_integer_or_null(value: Column) -> Column:
    """Cast a variant to long if it was written as an unquoted 64-bit integer, otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("long"))


def explode_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Explode each JSON object into one row per top-level field, adding ``field_name`` and ``json_type``.

    Duplicate keys keep their last value. Rows whose text is not exactly one JSON object are dropped.
    """
    # Parsing values as strings drops their quotes, so prefix every string with a marker to distinguish "17" from 17.
    marked_json = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    field_names = map_keys("_fields")
    deduplicated_entries = when(
        size(array_distinct(field_names)) == size(field_names), map_entries("_fields")
    ).otherwise(
        F.filter(
            map_entries("_fields"),
            lambda entry, index: array_position(reverse(field_names), entry["key"])
            == size(field_names) - index,
        )
    )
    value = col("_entry.value")
    json_type = (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?[0-9]+$"), "integer")
        .otherwise("number")
    )
    return (
        with_json_object(df, "_fields", marked_json, "MAP<STRING, STRING>")
        .withColumn("_entry", explode(deduplicated_entries))
        .withColumns(
            {
                "field_name": substr("_entry.key", lit(len(_STRING_MARKER) + 1)),
                "json_type": json_type,
            }
        )
        .drop("_fields", "_entry")
    )
