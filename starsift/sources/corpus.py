"""Parsers for the training corpus: a label file and a review text file.

Both take a DataFrame of ``line_id`` and ``line``. Malformed lines are flagged and never fail a job.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import class_label
from starsift.functions.parsing import (
    parse_day,
    parse_id,
    parse_label,
    parse_rating,
    split_fields,
)
from starsift.operators.rows import with_column_evaluated_once


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse user, product, rating, label (-1 or 1) and date from each line; ignore extra fields."""
    fields = {
        "user_id": parse_id(_field(0)),
        "prod_id": parse_id(_field(1)),
        "rating": parse_rating(_field(2)),
        "label": parse_label(_field(3)),
        "date": parse_day(_field(4)),
    }
    return _parse(lines, 5, fields, required=list(fields))


def parse_content_lines(lines: DataFrame) -> DataFrame:
    """Parse user, product name and date; ``review`` is the rest, with whitespace normalized."""
    fields = {
        "user_id": parse_id(_field(0)),
        "name": _field(1),
        "date": parse_day(_field(2)),
        "review": F.coalesce(_field(3), F.lit("")),
    }
    return _parse(lines, 3, fields, required=["user_id", "date"])


def read_labels(lines: DataFrame) -> DataFrame:
    """Return the well-formed label records, with ``label`` encoded for the classifier."""
    labels = parse_label_lines(lines).filter("well_formed").drop("well_formed")
    return labels.withColumn("label", class_label(F.col("label")))


def read_texts(lines: DataFrame) -> DataFrame:
    """Return the well-formed content records."""
    return parse_content_lines(lines).filter("well_formed").drop("well_formed")


def _field(index: int) -> Column:
    return F.get("_fields", index)


def _parse(
    lines: DataFrame, n_fields: int, fields: dict[str, Column], required: list[str]
) -> DataFrame:
    split_df = with_column_evaluated_once(
        lines, "_fields", split_fields("line", n_fields)
    )
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    parsed_df = with_column_evaluated_once(split_df, "_typed", record).select(
        "line_id", "_typed.*"
    )
    not_null_checks = (F.col(name).isNotNull() for name in required)
    return parsed_df.withColumn("well_formed", reduce(and_, not_null_checks))
