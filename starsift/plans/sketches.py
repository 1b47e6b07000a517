"""Plans for approximate aggregations that use bounded memory regardless of data size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.dataset import Dataset
from starsift.reports import sketches
from starsift.scratch import scratch_path
from starsift.sources.exports import publish


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words for each star rating."""
    data = Dataset(spark, data_dir)
    return sketches.frequent_words(data["reviews"], data["stop_words"])


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct restaurant reviewers per state.

    The estimates are computed from persisted, mergeable sketches.
    """
    data = Dataset(spark, data_dir)
    audience_sketches = sketches.build_audience_sketches(
        data["reviews"], data.restaurants
    )
    return sketches.estimate_audience(
        publish(audience_sketches, scratch_path(spark, "audience"))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of review length for each star rating."""
    return sketches.length_quantiles(Dataset(spark, data_dir)["reviews"])


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly vocabulary growth relative to the classifier's hash bucket count."""
    return sketches.vocabulary_growth(Dataset(spark, data_dir)["reviews"])
