"""Clean review text and split it into classifier tokens or words."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning keeps ASCII digits, ASCII letters, space and comma. They are listed individually because
# Java matches this character class about four times as fast as the equivalent ranges.
UNWANTED_CHARACTERS = f"[^{string.digits}{string.ascii_letters} ,]+"


def clean_text(text: Column | str, keep_breaks: bool = False) -> Column:
    """Remove everything but ASCII letters, digits, spaces and commas. Nulls are preserved.

    Tabs and line breaks are also removed, which concatenates adjacent words, unless
    ``keep_breaks`` is set to replace them with spaces first.
    """
    if keep_breaks:
        text = F.regexp_replace(text, r"[\t\n\x0B\f\r]", " ")
    return F.regexp_replace(text, UNWANTED_CHARACTERS, "")


def tokenize(text: Column | str, keep_breaks: bool = False) -> Column:
    """Split cleaned, lowercased text on spaces into classifier tokens. Commas are retained."""
    return _split_on_spaces(F.lower(clean_text(text, keep_breaks)))


def tokenize_sql(column: str) -> str:
    """Return :func:`tokenize` as a SQL expression that can be stored in a saved model."""
    cleaned = f"regexp_replace(coalesce({column}, ''), '{UNWANTED_CHARACTERS}', '')"
    return f"array_remove(split(lower({cleaned}), ' '), '')"


def tokenize_words(
    text: Column | str, lowercase: bool = True, keep_breaks: bool = False
) -> Column:
    """Split cleaned text into alphanumeric words, preserving their order."""
    normalized = F.replace(clean_text(text, keep_breaks), F.lit(","), F.lit(" "))
    return _split_on_spaces(F.lower(normalized) if lowercase else normalized)


def _split_on_spaces(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")
