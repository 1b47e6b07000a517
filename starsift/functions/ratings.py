"""Predicates and aggregates for star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR_VALUES = (1, 2, 3, 4, 5)
HIGH_STARS = 4
LOW_STARS = 2
PERIODS = ("year", "quarter", "month", "week")


def is_rated(stars_col: str = "stars") -> Column:
    """Return whether a review has a valid rating of one to five stars."""
    return F.col(stars_col).between(1, 5)


def is_high(stars_col: str = "stars", threshold: int = HIGH_STARS) -> Column:
    """Return whether a rating is positive (four or five stars by default)."""
    return F.col(stars_col).between(threshold, 5)


def is_low(stars_col: str = "stars", threshold: int = LOW_STARS) -> Column:
    """Return whether a rating is negative (one or two stars by default)."""
    return F.col(stars_col).between(1, threshold)


def truncate_to_period(date_col: str, period: str) -> Column:
    """Return the year number, or the start date of a shorter period, aliased to ``period``."""
    if period not in PERIODS:
        raise ValueError(f"a period is one of {', '.join(PERIODS)}, not {period!r}")
    return (F.year(date_col) if period == "year" else F.trunc(date_col, period)).alias(
        period
    )


def valid_stars_or_null(stars_col: str = "stars") -> Column:
    """Replace out-of-range ratings with null so that aggregates skip them."""
    return F.when(is_rated(stars_col), F.col(stars_col))


def star_counts(stars_col: str = "stars") -> list[Column]:
    """Return the aggregates ``n_1`` to ``n_5``, which count the rows with each rating."""
    return [
        F.count_if(F.col(stars_col) == value).alias(f"n_{value}")
        for value in STAR_VALUES
    ]


def total(count_col: Column | str) -> Column:
    """Sum partial counts, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def pooled_mean(sum_col: str, count_col: str) -> Column:
    """Compute the overall mean from partial sums and counts, or null if no rows were counted."""
    return F.try_divide(F.sum(sum_col), F.sum(count_col))
