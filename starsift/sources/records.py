"""JSON record validation and field parsing, shared by the dumps and the feed.

A line is a valid *record* if it is exactly one JSON object whose id is a non-empty string. Fields
that are missing or have the wrong JSON type are null, and duplicate keys resolve to the last value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.json_fields import (
    json_bigint,
    json_date,
    json_int,
    get_json_field,
    json_number,
    parse_json_object,
    json_string,
)
from starsift.operators.rows import with_column_evaluated_once

Reader = Callable[[Column], Column]

ID_FIELDS = {"review": "review_id", "business": "business_id", "user": "user_id"}

# The key in a business's attributes that holds its price range.
PRICE_FIELD = "RestaurantsPriceRange2"

SIGNUP_FIELD = "member_since"


def field_readers(
    kind: str, signup_field: str = SIGNUP_FIELD, read_number: Reader = json_number
) -> dict[str, Reader]:
    """Map each expected JSON field of a record kind to its reader function."""
    return {
        "review": {
            "review_id": json_string,
            "business_id": json_string,
            "user_id": json_string,
            "text": json_string,
            "stars": json_int,
            "date": json_date,
        },
        "business": {
            "business_id": json_string,
            "name": json_string,
            "city": json_string,
            "state": json_string,
            "postal_code": json_string,
            "latitude": read_number,
            "longitude": read_number,
            "stars": read_number,
            "review_count": json_bigint,
            "is_open": json_int,
            "categories": json_string,
            "attributes": lambda attributes: json_string(
                get_json_field(attributes, PRICE_FIELD)
            ),
        },
        "user": {
            "user_id": json_string,
            "average_stars": read_number,
            "review_count": json_bigint,
            signup_field: json_date,
        },
    }[kind]


def parse_lines(
    lines: DataFrame,
    kind: str,
    signup_field: str = SIGNUP_FIELD,
    read_number: Reader = json_number,
) -> DataFrame:
    """Parse each ``line`` once, adding its typed fields and rejection ``reason``.

    The price range is renamed to ``price_raw`` and the signup date to ``member_since``.
    """
    readers = field_readers(kind, signup_field, read_number)
    parsed = F.col("_object")
    kind_aliases = {
        "business": {"attributes": "price_raw"},
        "user": {signup_field: SIGNUP_FIELD},
    }
    aliases = kind_aliases.get(kind, {})
    fields = (
        read(parsed[name]).alias(aliases.get(name, name))
        for name, read in readers.items()
    )
    reason = rejection_reason(json_string(parsed[ID_FIELDS[kind]])).alias("reason")
    return with_json_object(lines, list(readers)).select(
        *lines.columns, *fields, reason
    )


def with_json_object(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``_object``: the given fields of each ``line`` as variants, or null for non-objects."""
    # Without this, a duplicate key in a nested value fails the whole line. Evaluation is lazy, so
    # the setting must stay enabled.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_evaluated_once(
        lines, "_object", parse_json_object(F.col("line"), fields)
    )


def rejection_reason(record_id: Column) -> Column:
    """Return blank, not_object or no_id for an invalid :func:`with_json_object` row, else null."""
    return (
        F.when(record_id != "", None)
        .when(F.col("line").rlike(r"\A\s*\z"), "blank")
        .when(F.col("_object").isNull(), "not_object")
        .otherwise("no_id")
    )
