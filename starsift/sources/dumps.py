"""Readers for the bulk dumps: three JSON Lines files, two CSV files and plain text files.

Schemas are explicit, so nothing is inferred and unknown JSON fields are ignored. JSON lines are
validated with the same rules as the feed, and invalid lines are dropped. Because dumps are often
table exports, their floating-point fields may also contain a quoted NaN or infinity.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from starsift.functions.json_fields import json_double
from starsift.sources.records import SIGNUP_FIELD, parse_lines

# Income columns are read by position: c2 is the area name and c7 is its household income.
INCOME_CSV = ", ".join(f"c{index} string" for index in range(9))

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_business_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read businesses, flattening the nested price range into the string column ``price_raw``."""
    return _read_dump(spark, path, "business")


def read_review_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews. Stars may be written as ``5`` or ``5.0``; non-integer values become null."""
    return _read_dump(spark, path, "review")


def read_user_dump(
    spark: SparkSession, path: str, signup_field: str = SIGNUP_FIELD
) -> DataFrame:
    """Read all users, renaming the site-specific signup date field to ``member_since``."""
    return _read_dump(spark, path, "user", signup_field)


def extract_raw_json_field(spark: SparkSession, path: str, field: str) -> DataFrame:
    """Extract a string field from each JSON line by regex; accurate enough to count hot keys."""
    value = F.regexp_extract("value", rf'"{field}"\s*:\s*"([^"]*)"', 1)
    return spark.read.text(path).select(F.nullif(value, F.lit("")).alias(field))


def read_income_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the income file as string columns ``c0`` to ``c8``. Header lines are read as data."""
    return csv_reader(spark).schema(INCOME_CSV).load(path)


def read_zip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ZIP code file using its header, as strings to preserve leading zeros."""
    return csv_reader(spark).load(path, header=True)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a standard CSV reader: an empty field is null and ``""`` is an empty string."""
    # Spark reads both as null by default. A null sentinel absent from the data distinguishes them.
    reader = spark.read.format("csv").options(**CSV_DIALECT)
    return reader.options(multiLine=True, nullValue=uuid.uuid4().hex)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line``, with a ``line_id`` in file order regardless of input splits."""
    line_id = F.struct(
        F.col("_metadata.file_name"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"), F.col("value").alias("line")
    )


def _read_dump(
    spark: SparkSession, path: str, kind: str, signup_field: str = SIGNUP_FIELD
) -> DataFrame:
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    parsed_df = parse_lines(lines, kind, signup_field, json_double)
    return parsed_df.filter(F.col("reason").isNull()).drop("line", "reason")
