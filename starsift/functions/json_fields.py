"""Strictly typed field extraction from JSON lines.

Spark's JSON reader coerces numbers to strings, rejects ``5.0`` as an integer and ignores trailing
content after the first value. These helpers first read each field as a variant, which preserves
its JSON type, so a field of the wrong type becomes null without affecting other fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.parsing import parse_leading_day

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_object(line: Column, fields: Iterable[str]) -> Column:
    """Parse ``fields`` into a struct of variants; null unless the line is exactly one JSON object.

    The line is wrapped in an array, followed by a sentinel holding the line's own hash. The
    sentinel parses as the second element only if nothing but whitespace follows the object.
    """
    sentinel = F.xxhash64(line)
    wrapped = F.concat(
        F.lit('{"items":['), line, F.lit(',{"_seal":'), sentinel, F.lit("}]}")
    )
    item_ddl = ", ".join(f"`{name}` variant" for name in [*fields, "_seal"])
    parsed = F.from_json(
        wrapped, f"items array<struct<{item_ddl}>>, broken string", _STRICT_JSON
    )

    def get_first_item_if_valid(envelope: Column) -> Column:
        parsed_sentinel = F.get(envelope["items"], 1)["_seal"].try_cast("bigint")
        is_valid = envelope["broken"].isNull() & (parsed_sentinel == sentinel)
        return F.when(is_valid, F.get(envelope["items"], 0))

    return F.transform(F.array(parsed), get_first_item_if_valid)[0]


def get_json_field(value: Column, name: str) -> Column:
    """Return a nested field as a variant, or null if ``value`` is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def json_string(value: Column) -> Column:
    """Decode a JSON string. Other types become null because only strings can be cast to binary."""
    return value.try_cast("binary").cast("string")


def json_number(value: Column) -> Column:
    """Cast any JSON number to a double. Numeric strings and booleans become null."""
    return F.when(
        _variant_type(value).isin("BIGINT", "DECIMAL", "DOUBLE"),
        value.try_cast("double"),
    )


def json_double(value: Column) -> Column:
    """Like :func:`json_number`, but also accept NaN and infinities, which JSON must quote."""
    is_non_finite = json_string(value).isin("NaN", "Infinity", "-Infinity")
    return F.coalesce(
        json_number(value), F.when(is_non_finite, value.try_cast("double"))
    )


def json_bigint(value: Column) -> Column:
    """Extract a whole JSON number that fits in 64 bits: ``5.0`` becomes 5 and ``3.5`` null."""
    as_bigint = value.try_cast("bigint")
    # A decimal's fractional part may be small enough to be lost in double precision.
    has_fraction = (_variant_type(value) == "DECIMAL") & F.to_json(value).rlike(
        r"\.[0-9]*[1-9]"
    )
    return F.when((as_bigint == json_number(value)) & ~has_fraction, as_bigint)


def json_int(value: Column) -> Column:
    """Extract a whole JSON number that fits in 32 bits."""
    return json_bigint(value).try_cast("int")


def json_date(value: Column) -> Column:
    """Parse the date prefix of a JSON string."""
    return parse_leading_day(json_string(value))


def _variant_type(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1)
