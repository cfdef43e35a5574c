"""Strict JSON parsing and typed access to VARIANT values.

Spark's JSON reader coerces any value to a string for a STRING field, and a VARIANT cast coerces "12"
to 12. Fields whose JSON type matters are therefore read as VARIANT and validated here.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "rejected",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Randomized so that input data cannot spoof the sentinel.
_END_SENTINEL = secrets.token_hex(8)


def parse_object(body: Column, fields: str = "") -> Column:
    """Parse a body that should be a single JSON object with the given DDL fields.

    `from_json` stops after the first value and ignores whatever follows. Wrapping the body in an
    array, followed by a sentinel element, detects trailing text in the same pass. Read the result
    with `is_valid_parse` and `parsed_value`.
    """
    struct_fields = ", ".join(filter(None, [fields, "_closing: STRING"]))
    wrapped_body = concat(
        lit('{"values":['), body, lit(f',{{"_closing":"{_END_SENTINEL}"}}]}}')
    )
    return from_json(
        wrapped_body,
        f"values ARRAY<STRUCT<{struct_fields}>>, rejected STRING",
        _STRICT_JSON_OPTIONS,
    )


def parsed_value(parsed: Column) -> Column:
    return get(parsed["values"], 0)


def is_valid_parse(parsed: Column) -> Column:
    """Check whether the body was exactly one JSON object whose typed fields matched the schema. Never returns null."""
    return (
        parsed["rejected"].isNull()
        & parsed_value(parsed).isNotNull()
        & get(parsed["values"], 1)["_closing"].eqNullSafe(_END_SENTINEL)
        & (size(parsed["values"]) == 2)
    )


def json_field(value: Column, name: str) -> Column:
    """Return a field of a JSON object, or null if the value is missing, null or not an object."""
    return try_variant_get(value, f"$['{name}']", "variant")


def json_text(value: Column) -> Column:
    """Extract a JSON string, returning null if it is empty or has another type."""
    text = try_variant_get(value, "$", "string")
    return when((schema_of_variant(value) == "STRING") & (text != ""), text)


def json_number(value: Column, data_type: str = "double") -> Column:
    """Extract a JSON number, returning null if it has another type or overflows `data_type`."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
        try_variant_get(value, "$", data_type),
    )


def json_integer(value: Column, data_type: str = "int") -> Column:
    """Extract a JSON integer literal, returning null if it is anything else or overflows `data_type`."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", data_type)
    )


def is_text_or_null(value: Column, if_missing: Column | bool = True) -> Column:
    return coalesce(schema_of_variant(value).isin("STRING", "VOID"), lit(if_missing))


def is_object_or_null(value: Column) -> Column:
    as_object = try_variant_get(value, "$", "struct<any: variant>")
    return value.isNull() | is_variant_null(value) | as_object.isNotNull()
