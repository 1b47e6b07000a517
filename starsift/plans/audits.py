"""Data quality checks for the inputs and the load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.dataset import Dataset
from starsift.reports import audits
from starsift.sources.feed import read_records


def review_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review that the load job drops, with the reason."""
    dataset = Dataset(spark, data_dir)
    return audits.find_dropped_reviews(
        dataset["reviews"], dataset.businesses, dataset.income
    )


def county_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's income when matched by first word and by full name."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_county_matches(dataset["county_income"], dataset["zip_codes"])


def stale_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored restaurants that have closed or no longer qualify according to the feed."""
    dataset = Dataset(spark, data_dir)
    records = read_records(dataset["feed_lines"], "business")
    return audits.find_stale_restaurants(
        dataset.restaurants, records, dataset["reviews"]
    )


def business_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each business's published review count and rating with the input reviews."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_business_totals(dataset.businesses, dataset["reviews"])


def reviewer_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose author is missing, is unknown or signed up after the review date."""
    dataset = Dataset(spark, data_dir)
    return audits.find_invalid_author_references(
        dataset["reviews"], dataset["reviewers"]
    )


def label_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (user, date) keys where joining texts to labels drops rows or is ambiguous."""
    dataset = Dataset(spark, data_dir)
    return audits.find_label_mismatches(dataset.texts, dataset.labels)
