"""Bulk load three JSON Lines dumps and two CSV files into four keyed tables.

Every step is an upsert, so the load is idempotent and can be restarted after any failure.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.geography import DEFAULT_MARKET, Market
from starsift.operators.income import zip_income
from starsift.operators.joins import HotKeys
from starsift.operators.restaurants import (
    select_open_restaurants,
    select_restaurant_reviews,
    restaurant_zip_codes,
)
from starsift.operators.rows import union_all
from starsift.session import run_concurrently
from starsift.sources import dumps
from starsift.sources.records import SIGNUP_FIELD
from starsift.sources.store import Store
from starsift.sources.tables import BUSINESS, CORE_TABLES, INCOME, REVIEW, USER

logger = logging.getLogger(__name__)


class DumpPaths(NamedTuple):
    """Paths to the five inputs. Each is a file or a directory of files."""

    income: str
    zip_codes: str
    businesses: str
    reviews: str
    users: str

    @classmethod
    def under(cls, input_dir: str) -> DumpPaths:
        """Build the input paths from the default file names under ``input_dir``."""
        names = (
            "income.csv",
            "zip_codes.csv",
            "business.json",
            "review.json",
            "user.json",
        )
        return cls(*(f"{input_dir}/{name}" for name in names))


def run_load(
    store: Store,
    paths: DumpPaths,
    full_county_names: bool = False,
    signup_field: str = SIGNUP_FIELD,
    market: Market = DEFAULT_MARKET,
) -> None:
    """Load all four tables. Reviews load last, as the business and income tables filter them."""
    for spec in CORE_TABLES:
        store.table(spec)
    independent_loads = [
        partial(
            load_income, store, paths.income, paths.zip_codes, full_county_names, market
        ),
        partial(load_businesses, store, paths.businesses, market),
        partial(load_users, store, paths.users, signup_field),
    ]
    run_concurrently(store.spark, independent_loads)
    load_reviews(store, paths.reviews)


def load_income(
    store: Store,
    income_path: str,
    zip_path: str,
    full_county_names: bool = False,
    market: Market = DEFAULT_MARKET,
) -> None:
    """Upsert each covered ZIP code with its county's household income."""
    areas = dumps.read_income_csv(store.spark, income_path)
    zip_codes = dumps.read_zip_csv(store.spark, zip_path)
    store.table(INCOME).upsert(zip_income(areas, zip_codes, full_county_names, market))


def load_businesses(store: Store, path: str, market: Market = DEFAULT_MARKET) -> None:
    """Upsert the open restaurants in the covered states."""
    businesses = dumps.read_business_dump(store.spark, path)
    store.table(BUSINESS).upsert(select_open_restaurants(businesses, market))


def load_reviews(store: Store, path: str) -> None:
    """Upsert the reviews of stored restaurants whose ZIP code is in the income table."""
    reviews = dumps.read_review_dump(store.spark, path)
    hot_keys = HotKeys(
        dumps.extract_raw_json_field(store.spark, path, "business_id"), "business_id"
    )
    store.table(REVIEW).upsert(
        select_restaurant_reviews(reviews, stored_zip_codes(store), hot_keys)
    )


def load_users(store: Store, path: str, signup_field: str = SIGNUP_FIELD) -> None:
    """Upsert all users."""
    upserted = store.table(USER).upsert(
        dumps.read_user_dump(store.spark, path, signup_field)
    )
    warn_if_signup_dates_missing(upserted, signup_field)


def warn_if_signup_dates_missing(users: DataFrame, signup_field: str) -> None:
    """Log a warning if all sign-up dates are null, which suggests ``signup_field`` is wrong."""
    if users.dropna(subset=SIGNUP_FIELD).isEmpty() and not users.isEmpty():
        logger.warning("no user has a date in %r; name the sign-up field", signup_field)


def stored_zip_codes(store: Store) -> DataFrame:
    """Return the stored restaurants whose reviews should be loaded, with their ZIP codes."""
    return restaurant_zip_codes(store.read(BUSINESS), store.read(INCOME))


def row_counts(store: Store) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each of the four core tables."""
    return union_all(
        store.read(spec).select(
            F.lit(spec.name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for spec in CORE_TABLES
    )
