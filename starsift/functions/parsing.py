"""Strict parsers for text fields. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"


def split_fields(line: Column | str, n_fields: int) -> Column:
    """Collapse ASCII whitespace and split a line into ``n_fields`` fields plus the remainder."""
    return F.split(F.trim(F.regexp_replace(line, r"\s+", " ")), " ", n_fields + 1)


def parse_id(field: Column | str) -> Column:
    """Parse an id of 1 to 18 digits, which always fits in a bigint."""
    return _parse(field, r"(\d{1,18})", "bigint")


def parse_rating(field: Column | str) -> Column:
    """Parse a single-digit rating with optional decimal places."""
    return _parse(field, r"(\d(?:\.\d+)?)", "double")


def parse_label(field: Column | str) -> Column:
    """Parse a corpus label: -1 for deceptive or 1 for genuine."""
    return _parse(field, r"(-?1)", "int")


def parse_day(field: Column | str) -> Column:
    """Parse a valid year-month-day date. Month and day need not be zero-padded."""
    return _parse(field, rf"({_YEAR}-\d\d?-\d\d?)", "date")


def parse_leading_day(field: Column | str) -> Column:
    """Parse a valid ``yyyy-mm-dd`` prefix from a date or timestamp string."""
    return _parse(field, rf"({_YEAR}-\d\d-\d\d)(?s:.*)", "date")


def parse_income(field: Column | str) -> Column:
    """Parse dollars, truncating cents. Placeholders such as ``(X)`` or ``250,000+`` become null."""
    return _parse(F.trim(field), r"([+-]?\d{1,9})(?:\.\d+)?", "int")


def price_range(field: Column | str) -> Column:
    """Parse a restaurant's price range, defaulting to 0 if it is missing or not an integer."""
    return F.coalesce(_parse(F.trim(field), r"([+-]?\d{1,9})", "int"), F.lit(0))


def _parse(field: Column | str, pattern: str, data_type: str) -> Column:
    return F.regexp_extract(field, rf"\A{pattern}\z", 1).try_cast(data_type)
