"""Household income by ZIP code, derived from county-level data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.geography import (
    DEFAULT_MARKET,
    Market,
    county_first_word,
    county_full_name,
    state_code,
)
from starsift.functions.parsing import parse_income
from starsift.operators.ranking import top_k_per_group

COUNTY_KEY = ["state", "county"]


def county_incomes(
    areas: DataFrame, full_names: bool = False, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return the maximum ``avg_income`` and area count (``n_areas``) per market state and county.

    The county key is the first word of the area name, or the whole name with ``full_names``.
    Header, national and state rows are dropped because they have no market state after a comma.
    """
    parse_county = county_full_name if full_names else county_first_word
    return (
        areas.withColumns(
            {"state": state_code("c2", market), "county": parse_county("c2")}
        )
        .dropna(subset="state")
        .groupBy(COUNTY_KEY)
        .agg(
            F.max(parse_income("c7")).alias("avg_income"),
            F.count_distinct(F.lower("c2")).alias("n_areas"),
        )
    )


def covered_zip_codes(
    zip_codes: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Filter ZIP codes to the market's states, lowercasing state and county."""
    normalized = zip_codes.select(
        "zip_code", *(F.lower(name).alias(name) for name in COUNTY_KEY)
    )
    return normalized.filter(
        F.col("state").isin([code.lower() for code in market.states.values()])
    )


def zip_income(
    areas: DataFrame,
    zip_codes: DataFrame,
    full_names: bool = False,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Join each ZIP code to its county's income, which may be null.

    A ZIP code spanning several counties gets the highest income. By default the join uses the first
    word of the income file's county name, so multi-word counties match only with ``full_names``.
    """
    matches = (
        covered_zip_codes(zip_codes, market)
        .dropna(subset="zip_code")
        .join(county_incomes(areas, full_names, market), COUNTY_KEY)
    )
    top_matches = top_k_per_group(
        matches, ["zip_code"], [F.desc("avg_income"), *COUNTY_KEY], k=1
    )
    return top_matches.select("zip_code", *COUNTY_KEY, "avg_income")
