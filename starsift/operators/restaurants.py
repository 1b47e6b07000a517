"""Filter businesses and reviews to the scope of the analysis and map them to the storage schema."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.geography import DEFAULT_MARKET, Market
from starsift.functions.parsing import price_range
from starsift.operators.joins import HotKeys, Lookup, lookup_join

# Maps column names in the source dump to their names in the review table.
_DUMP_TO_STORE_COLUMNS = {"text": "review", "stars": "r_stars", "date": "r_date"}


def _eligibility_checks(market: Market) -> dict[str, Column]:
    """Return the conditions a business must meet, keyed by failure reason."""
    return {
        "not_open": F.col("is_open") == 1,
        "other_state": F.col("state").isin(*market.states.values()),
        "not_restaurant": F.col("categories").contains(market.category),
    }


def is_open_restaurant(market: Market = DEFAULT_MARKET) -> Column:
    """Return a case-sensitive predicate for open businesses in the market. Nulls do not match."""
    return reduce(and_, _eligibility_checks(market).values())


def disqualification_reason(market: Market = DEFAULT_MARKET) -> Column:
    """Return the first :func:`is_open_restaurant` check a business fails, or null if all pass."""
    checks = _eligibility_checks(market).items()
    return F.coalesce(
        *(F.when(condition, None).otherwise(reason) for reason, condition in checks)
    )


def select_open_restaurants(
    businesses: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return open restaurants in the business table schema. Extra columns pass through."""
    return (
        businesses.filter(is_open_restaurant(market))
        .withColumnRenamed("business_id", "b_id")
        .withColumns(
            {"pricerange": price_range("price_raw"), "b_stars": F.col("stars")}
        )
        .drop("is_open", "price_raw", "stars")
    )


def restaurant_zip_codes(restaurants: DataFrame, income: DataFrame) -> DataFrame:
    """Return ``business_id`` and ``zip_code`` for restaurants whose ZIP code has income data."""
    zip_codes = restaurants.select(
        F.col("b_id").alias("business_id"), F.col("postal_code").alias("zip_code")
    )
    return lookup_join(zip_codes, income.select("zip_code"), "zip_code", "left_semi")


def select_restaurant_reviews(
    reviews: DataFrame, zip_codes: DataFrame | Lookup, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return reviews of restaurants in :func:`restaurant_zip_codes`, in the review table schema.

    Reviews are not deduplicated, and extra columns pass through.
    """
    lookup = (
        zip_codes if isinstance(zip_codes, Lookup) else Lookup(zip_codes, "business_id")
    )
    return lookup.join(reviews, hot=hot_keys).withColumnsRenamed(_DUMP_TO_STORE_COLUMNS)


def rename_to_dump_columns(stored_reviews: DataFrame) -> DataFrame:
    """Rename review table columns back to the source dump's names, which most reports expect."""
    return stored_reviews.withColumnsRenamed(
        {new: old for old, new in _DUMP_TO_STORE_COLUMNS.items()}
    )
