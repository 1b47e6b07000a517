"""Extracts for dashboards and external tools. Each function returns the data it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators.reviews import deduplicate_and_sort_reviews
from starsift.operators.sizing import limit_text_partition_size
from starsift.operators.terms import CLOUD_SIZE, Lexicon, aggregate_per_business
from starsift.reports.words import word_clouds
from starsift.sources.exports import publish, read_csv, write_csv


def export_reviews(reviews: DataFrame, path: str) -> DataFrame:
    """Export deduplicated reviews as CSV, sorted by ``review_id`` within and across files.

    Values are written unchanged. A rerun overwrites the previous export.
    """
    sorted_reviews = deduplicate_and_sort_reviews(reviews)
    write_csv(sorted_reviews, path, replace=True)
    return read_csv(reviews.sparkSession, path, sorted_reviews.schema)


def publish_review_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write the denormalized review table, partitioned by state.

    Rebalancing keeps file sizes even despite skew. A rerun overwrites the previous table.
    """
    return publish(
        facts.hint("rebalance", "state"), path, partition_by="state", replace=True
    )


def publish_word_profiles(
    reviews: DataFrame, lexicon: Lexicon, path: str, k: int = CLOUD_SIZE
) -> DataFrame:
    """Write the top ``k`` terms per business, sorted by business for data skipping on lookups."""
    with limit_text_partition_size(reviews):
        profiles = aggregate_per_business(
            reviews, lambda batch: word_clouds(batch, lexicon, k=k)
        )
        return publish(profiles.sortWithinPartitions("business_id", "rank"), path)
