"""Plans that upsert feed records into keyed tables and export files for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.geography import Market
from starsift.jobs import extracts, markets, migration, mirror, updates
from starsift.operators.joins import HotKeys
from starsift.operators.restaurants import select_restaurant_reviews
from starsift.operators.reviews import deduplicate_reviews
from starsift.plans.dataset import Dataset, create_scratch_store
from starsift.reports.ratings import review_facts
from starsift.scratch import scratch_path
from starsift.sources.store import Store
from starsift.sources.tables import BUSINESS, INCOME, REVIEW, USER

FOOD_MARKET = Market(
    {
        "Arizona": "AZ",
        "Alabama": "AL",
        "Louisiana": "LA",
        "South Carolina": "SC",
        "Vermont": "VT",
    },
    category="Food",
)


def upsert_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dump, upsert the feed's user records and return the user table."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    store.table(USER).upsert(data["reviewers"])
    updates.merge_users(store, data["feed_lines"])
    return store.read(USER)


def upsert_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's qualifying business records and return the business table."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    store.table(BUSINESS).upsert(data.restaurants)
    updates.merge_restaurants(store, data["feed_lines"])
    return store.read(BUSINESS)


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and edited reviews and return the review table."""
    data = Dataset(spark, data_dir)
    store = _restaurant_store(data)
    updates.merge_reviews(store, data["feed_lines"])
    return store.read(REVIEW)


def add_market_to_store(
    spark: SparkSession, data_dir: str, market: Market = FOOD_MARKET
) -> DataFrame:
    """Add a market to a populated store and return the change counts by table and state."""
    data = Dataset(spark, data_dir)
    inputs = data["county_income"], data["zip_codes"], data.businesses, data["reviews"]
    return markets.add_market(_restaurant_store(data), market, *inputs)


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a populated store to ORC, verify the copy and return a profile of each column."""
    data = Dataset(spark, data_dir)
    source = _restaurant_store(data)
    source.table(USER).upsert(data["reviewers"])
    return migration.migrate(source, Store(spark, scratch_path(spark, "store"), "orc"))


def resume_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one step of the feed, resume to completion and return the daily load ledger."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    for max_steps in (1, None):
        mirror.bootstrap_mirrors(
            store, data["reviews"], data.businesses, data["reviewers"]
        )
        mirror.apply_feed(store, data["feed_lines"], max_steps=max_steps)
    return store.read(mirror.LEDGER)


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reviews to sorted CSV and read them back. The round trip is lossless."""
    reviews = Dataset(spark, data_dir)["reviews"]
    return extracts.export_reviews(reviews, scratch_path(spark, "reviews-csv"))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored reviews with restaurant, area income and author data, partitioned by state."""
    data = Dataset(spark, data_dir)
    hot_keys = HotKeys(data["reviews"], "user_id", "business_id")
    reviews = deduplicate_reviews(
        select_restaurant_reviews(data["reviews"], data.restaurant_zip_codes, hot_keys)
    )
    facts = review_facts(
        reviews, data.restaurants, data.income, data["reviewers"], hot_keys
    )
    return extracts.publish_review_facts(facts, scratch_path(spark, "review-facts"))


def _restaurant_store(data: Dataset) -> Store:
    """Create a scratch store with the business, income and review tables the load job produces."""
    store = create_scratch_store(data.spark)
    store.table(BUSINESS).upsert(data.restaurants)
    store.table(INCOME).upsert(data.income)
    store.table(REVIEW).upsert(data.kept_reviews)
    return store
