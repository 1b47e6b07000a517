"""Detect direct identifiers (PII) in text for redaction, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and the regex stack shallow on very long words and digit sequences.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def may_contain_identifiers(text: Column) -> Column:
    """Check for a digit or ``@``, as a cheap prefilter with no false negatives."""
    return text.rlike("[0-9@]")


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Return one :func:`find_pattern_matches` row per email, IP address, card and phone number.

    Each kind is matched independently, left to right and without overlaps. IP octets must be at
    most 255, card numbers need 13 to 19 digits that pass the Luhn check, and phone numbers need 9
    to 15 digits. Invalid matches are dropped without retrying their substrings.
    """
    kind, value = F.col("kind"), F.col("value")
    digits = extract_digits(value)
    octets_in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
    )
    is_valid = (
        F.when(kind == "ip", octets_in_range)
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    return find_pattern_matches(
        texts.filter(may_contain_identifiers(F.col("text"))), PATTERNS
    ).filter(is_valid)


def find_pattern_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return every match of each pattern in ``texts`` (key, text). Keys must be unique.

    Each row contains the ``key``, the pattern's ``kind``, the matched ``value``, its ``start`` and
    ``end`` in code points, and its ``byte_start`` and ``byte_end``. Offsets are running sums of the
    match and gap lengths, so the cost stays linear regardless of the number of matches in a text.
    """

    def build_segments(kind: str, pattern: str) -> Column:
        def build_segment(gap: Column, value: Column) -> Column:
            segment = F.concat(gap, value)
            sizes = F.length(segment).alias("chars"), F.octet_length(segment).alias(
                "bytes"
            )
            return F.struct(F.lit(kind).alias("kind"), value.alias("value"), *sizes)

        matches = F.regexp_extract_all("text", F.lit(pattern), 0)
        return F.zip_with(F.split("text", pattern), matches, build_segment)

    all_segments = F.concat(
        *(build_segments(kind, pattern) for kind, pattern in patterns.items())
    )
    segment_rows = texts.select("key", F.posexplode(all_segments)).select(
        "key", "pos", "col.*"
    )
    running_window = Window.partitionBy("key", "kind").orderBy("pos")
    end = F.sum("chars").over(running_window)
    byte_end = F.sum("bytes").over(running_window)
    return segment_rows.filter(F.col("value").isNotNull()).select(
        "key",
        "kind",
        "value",
        (end - F.length("value")).cast("int").alias("start"),
        end.cast("int").alias("end"),
        (byte_end - F.octet_length("value")).cast("int").alias("byte_start"),
        byte_end.cast("int").alias("byte_end"),
    )


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
