"""Behavioural reports based on review timing and authorship rather than review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.ratings import is_high, is_low, pooled_mean
from starsift.operators.propagation import BipartiteSide, run_alternating_updates
from starsift.operators.reviews import deduplicate_reviews, select_rated_reviews
from starsift.scratch import materialize


def detect_burst_days(
    reviews: DataFrame, min_reviews: int = 4, factor: int = 5, lookback_days: int = 30
) -> DataFrame:
    """Find days when a business's review count is at least ``factor`` times its trailing mean."""
    daily_counts = (
        deduplicate_reviews(reviews, "business_id", "date")
        .groupBy("business_id", "date")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(is_high()).alias("n_high"),
            F.count_if(is_low()).alias("n_low"),
        )
    )
    # Window partitions stay small: after aggregation, each business has at most one row per day.
    window = Window.partitionBy("business_id").orderBy(F.unix_date("date"))
    n_before = F.zeroifnull(
        F.sum("n_reviews").over(window.rangeBetween(-lookback_days, -1))
    )
    n_reviews = F.col("n_reviews")
    return (
        daily_counts.withColumn("n_before", n_before)
        .filter(n_reviews >= min_reviews)
        .filter(n_reviews * lookback_days >= F.col("n_before") * factor)
        .select("business_id", "date", "n_reviews", "n_before", "n_high", "n_low")
    )


def adjust_for_author_bias(
    reviews: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Compute each business's rating adjusted for author bias.

    A rating is modelled as the global mean plus a business effect plus an author bias. The two
    are estimated by alternating updates, each regularized towards 0 as if it had ``damping``
    additional reviews with zero residual.
    """
    edges = materialize(
        select_rated_reviews(reviews, "business_id", "user_id")
        .groupBy("business_id", "user_id")
        .agg(F.count("*").alias("n"), F.sum("stars").alias("star_sum")),
        "ratings",
    )
    mean = pooled_mean("star_sum", "n")
    global_mean = F.lit(edges.agg(mean).first()[0]).cast("double")
    residual_sum = F.sum(
        F.col("star_sum") - F.col("n") * (global_mean + F.col("value"))
    )
    bias = (residual_sum / (F.sum("n") + damping)).alias("value")
    businesses, _ = run_alternating_updates(
        edges,
        first=BipartiteSide(
            "business_id",
            [F.sum("n").alias("n_reviews"), mean.alias("avg_stars"), bias],
        ),
        second=BipartiteSide("user_id", [bias]),
        start=F.lit(0.0),
        iterations=iterations,
    )
    return businesses.withColumn("adjusted_stars", global_mean + F.col("value")).drop(
        "value"
    )
