"""Merge a batch of feed lines into the core tables and quarantine invalid lines.

The latest record for each id replaces the entire stored row. Merges are idempotent and never
delete rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.geography import DEFAULT_MARKET, Market
from starsift.jobs.load import stored_zip_codes, warn_if_signup_dates_missing
from starsift.operators.restaurants import (
    select_open_restaurants,
    select_restaurant_reviews,
)
from starsift.sources.exports import publish
from starsift.sources.feed import ARRIVAL_ORDER, validate_lines, read_records
from starsift.sources.records import SIGNUP_FIELD
from starsift.sources.store import Store
from starsift.sources.tables import BUSINESS, REVIEW, USER


def merge_users(
    store: Store, feed: DataFrame, signup_field: str = SIGNUP_FIELD
) -> None:
    """Upsert the feed's user records into the user table."""
    users = read_records(feed, "user", signup_field)
    warn_if_signup_dates_missing(
        store.table(USER).upsert(users, latest_by=ARRIVAL_ORDER), signup_field
    )


def merge_restaurants(
    store: Store, feed: DataFrame, market: Market = DEFAULT_MARKET
) -> None:
    """Upsert open restaurants in ``market``. A restaurant that has closed keeps its last row."""
    restaurants = select_open_restaurants(read_records(feed, "business"), market)
    store.table(BUSINESS).upsert(restaurants, latest_by=ARRIVAL_ORDER)


def merge_reviews(store: Store, feed: DataFrame) -> None:
    """Upsert reviews that pass the load job's filters, without reading the stored reviews."""
    reviews = select_restaurant_reviews(
        read_records(feed, "review"), stored_zip_codes(store)
    )
    store.table(REVIEW).upsert(reviews, latest_by=ARRIVAL_ORDER)


def route_feed_lines(feed: DataFrame, path: str) -> DataFrame:
    """Write feed lines to ``path`` partitioned by outcome, and return the quarantined lines.

    A single write sends each line to ``outcome=<kind>`` or ``outcome=quarantine``, so each lands
    in exactly one partition.
    """
    outcome = F.when(F.col("reason").isNull(), F.col("kind")).otherwise("quarantine")
    lines = validate_lines(feed).select(
        *feed.columns, "reason", outcome.alias("outcome")
    )
    published = publish(lines, path, partition_by="outcome")
    return published.filter(F.col("outcome") == "quarantine").drop("outcome")
