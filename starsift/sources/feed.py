"""The change feed: raw JSON lines containing new and updated reviews, businesses and users.

A feed has the columns ``line_id``, ``arrived_at``, ``kind`` and ``line``. Each line is either a
valid record or rejected. All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.json_fields import json_date, json_string
from starsift.sources.records import (
    ID_FIELDS,
    SIGNUP_FIELD,
    parse_lines,
    rejection_reason,
    with_json_object,
)

# Deduplication order: the last record for each id is the current version.
ARRIVAL_ORDER = ("arrived_at", "line_id")


def read_records(
    feed: DataFrame, kind: str, signup_field: str = SIGNUP_FIELD
) -> DataFrame:
    """Return valid records of one kind as ``arrived_at``, ``line_id`` and that kind's dump schema.

    Fields that are missing or have the wrong JSON type are null. Records are not deduplicated.
    """
    lines = feed.filter(F.col("kind") == kind).select(*ARRIVAL_ORDER, "line")
    parsed_df = parse_lines(lines, kind, signup_field)
    return parsed_df.filter(F.col("reason").isNull()).drop("line", "reason")


def validate_lines(feed: DataFrame) -> DataFrame:
    """Validate lines of every kind, parsing each line once.

    Sets ``record_id`` and ``review_date`` on valid records, and a rejection ``reason`` on all
    other lines: ``unknown_kind``, ``blank``, ``not_object`` or ``no_id``.
    """
    kind, parsed = F.col("kind"), F.col("_object")
    record_id = F.coalesce(
        *(
            F.when(kind == name, json_string(parsed[field]))
            for name, field in ID_FIELDS.items()
        )
    )
    is_valid = F.col("record_id").isNotNull()
    reason = F.when(
        kind.isin(*ID_FIELDS), rejection_reason(F.col("record_id"))
    ).otherwise("unknown_kind")
    review_date = F.when(is_valid & (kind == "review"), json_date(parsed["date"]))
    return (
        with_json_object(feed, [*ID_FIELDS.values(), "date"])
        .withColumn("record_id", F.nullif(record_id, F.lit("")))
        .withColumns({"review_date": review_date, "reason": reason})
        .drop("_object")
    )
