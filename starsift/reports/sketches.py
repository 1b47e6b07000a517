"""Approximate aggregates from fixed-size, mergeable sketches. Duplicate reviews count once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import tokenize, tokenize_words
from starsift.operators.features import N_BUCKETS
from starsift.operators.joins import lookup_join
from starsift.operators.reviews import deduplicate_reviews, select_rated_reviews
from starsift.operators.terms import remove_stop_words

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14

# Gives 10,000 counters at the default share, keeping the count error below 1/4,000 of the total.
_COUNTERS_PER_CANDIDATE = 25

# Top-k sketches are large, so per-task sketches are first merged into this many groups per rating.
_MERGE_PARTITIONS = 256

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def frequent_words(
    reviews: DataFrame, stop_words: DataFrame, share: float = 0.005
) -> DataFrame:
    """Find the words that make up at least ``share`` of all non-stop words at each star rating.

    There are no false negatives. False positives are possible, but none below half of ``share``.
    """
    words = select_rated_reviews(reviews).select(
        "stars", F.explode(tokenize_words("text")).alias("word")
    )
    n_candidates = math.ceil(2 / share)
    n_counters = _COUNTERS_PER_CANDIDATE * n_candidates
    partial_sketch = F.expr(f"approx_top_k_accumulate(word, {n_counters})")
    top_words = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary), {n_candidates})"
    )
    return (
        remove_stop_words(words, stop_words, "word")
        .withColumn("merger", F.spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("stars", "merger")
        .agg(partial_sketch.alias("summary"), F.count("*").alias("n"))
        .groupBy("stars")
        .agg(top_words.alias("top"), F.sum("n").alias("total"))
        .select("stars", F.inline("top").alias("word", "n_estimate"), "total")
        .filter(F.col("n_estimate") >= 0.75 * share * F.col("total"))
    )


def length_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of review length at each star rating."""
    lengths = reviews.select(
        "review_id", "stars", F.length("text").cast("bigint").alias("length")
    )
    quantiles = F.percentile_approx("length", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        select_rated_reviews(lengths, "length")
        .groupBy("stars")
        .agg(
            F.count("*").alias("n_reviews"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        )
    )


def build_audience_sketches(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count reviews and build a HyperLogLog ``sketch`` of distinct authors per state and year."""
    states = restaurants.select(F.col("b_id").alias("business_id"), "state")
    unique_reviews = deduplicate_reviews(reviews, "business_id", "user_id", "date")
    return (
        lookup_join(unique_reviews, states, "business_id")
        .groupBy("state", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct authors from :func:`build_audience_sketches`."""
    return sketches.withColumns(
        {
            "reviewers": F.hll_sketch_estimate("sketch"),
            "reviewers_to_date": _cumulative_distinct_estimate("state"),
        }
    ).drop("sketch")


def vocabulary_growth(reviews: DataFrame) -> DataFrame:
    """Estimate cumulative vocabulary size and mean tokens per hash bucket for each year.

    Review text is scanned twice to avoid shuffling it. Duplicate reviews do not affect the
    sketches. For the counts, reviews are deduplicated after the text is reduced to a token count.
    """
    dated_reviews = reviews.filter(F.col("date").isNotNull()).withColumn(
        "year", F.year("date")
    )
    sketches = (
        dated_reviews.select("year", F.explode_outer(tokenize("text")).alias("token"))
        .groupBy("year")
        .agg(F.hll_sketch_agg("token", _REGISTER_BITS).alias("sketch"))
    )
    token_counts = dated_reviews.select(
        "review_id", "year", F.size(tokenize("text")).alias("n_tokens")
    )
    return (
        deduplicate_reviews(token_counts)
        .groupBy("year")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .join(sketches, "year")
        .select("year", "n_tokens", _cumulative_distinct_estimate().alias("vocabulary"))
        .withColumn("tokens_per_bucket", F.col("vocabulary") / N_BUCKETS)
    )


def _cumulative_distinct_estimate(*partition_cols: str) -> Column:
    """Estimate the cumulative distinct count by merging sketches, given one row per year."""
    cumulative_window = Window.partitionBy(*partition_cols).orderBy("year")
    return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window))
