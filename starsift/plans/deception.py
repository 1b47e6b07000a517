"""Deception analysis based on ground-truth labels and reviewer behaviour, without review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.rings import find_rings
from starsift.plans.dataset import Dataset
from starsift.reports import behaviour, known_deception


def labelled_rating_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deception dashboards from ground-truth labels, as a classifier baseline."""
    return known_deception.summarise_product_years(
        Dataset(spark, data_dir).labelled_reviews
    )


def rank_shift_without_deceptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's change in overall rank when deceptive reviews are excluded."""
    return known_deception.compute_rank_shifts(
        Dataset(spark, data_dir).labelled_reviews
    )


def deception_by_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of deceptive reviews by rating and author activity level."""
    return known_deception.deception_by_activity(
        Dataset(spark, data_dir).labelled_reviews
    )


def spread_deception_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from the ground-truth labels to every author and product."""
    return known_deception.propagate_deception_risk(
        Dataset(spark, data_dir).labelled_reviews
    )


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a business's daily review count, which can indicate a paid campaign."""
    return behaviour.detect_burst_days(Dataset(spark, data_dir)["reviews"])


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts whose reviews repeatedly match on business, rating and date."""
    return find_rings(Dataset(spark, data_dir)["reviews"])


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rating adjusted for author rating bias."""
    return behaviour.adjust_for_author_bias(Dataset(spark, data_dir)["reviews"])
