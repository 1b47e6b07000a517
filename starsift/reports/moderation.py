"""Moderation reports: explanations for flagged reviews and author risk profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import is_deceptive
from starsift.functions.ratings import (
    STAR_VALUES,
    is_rated,
    star_counts,
    valid_stars_or_null,
)
from starsift.functions.text import tokenize
from starsift.operators.classifier import (
    bucket_contributions,
    score_reviews,
    with_bucket,
)
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import top_k_per_group
from starsift.operators.reviews import deduplicate_reviews
from starsift.operators.rows import count_items
from starsift.scratch import materialize


def explain_flags(model: PipelineModel, reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` tokens that most increase each flagged review's log odds of deception.

    The model is linear, so a token's contribution (``push``) is exactly the drop in log odds from
    removing its ``n`` occurrences. A review with no positive contributions gets one row with a
    null token.
    """
    texts = reviews.select("review_id", "business_id", "text")
    scored = score_reviews(model, texts, "text", log_odds=True)
    flagged = materialize(
        deduplicate_reviews(scored.filter(is_deceptive("prediction"))), "flagged"
    )
    weights = bucket_contributions(model)
    positive_weights = pa.table(
        {"bucket": np.flatnonzero(weights > 0), "unit": weights[weights > 0]}
    )
    # Safe to broadcast: at most one row per hash bucket, and the bucket count is fixed.
    bucket_weights = reviews.sparkSession.createDataFrame(positive_weights)
    tokens = count_items(flagged, tokenize("text"), item="token", count="n")
    contributions = with_bucket(tokens, "token").join(
        F.broadcast(bucket_weights), "bucket"
    )
    contributions = contributions.withColumn("push", F.col("n") * F.col("unit"))
    candidates = contributions.unionByName(flagged, allowMissingColumns=True)
    return (
        top_k_per_group(
            candidates, ["review_id"], [F.desc_nulls_last("push"), "token"], k
        )
        .filter(F.col("token").isNotNull() | (F.col("rank") == 1))
        .select(
            "review_id",
            "rank",
            "business_id",
            "p_genuine",
            "log_odds",
            "token",
            "n",
            "push",
        )
    )


def build_risk_profiles(scored: DataFrame, users: DataFrame) -> DataFrame:
    """Build a risk profile for each author.

    Profiles cover flagged reviews, peak reviews per day, account age at first review, the share of
    extreme ratings and rating deviation. ``avg_deviation`` is the mean absolute difference between
    the author's ratings and the mean rating from all other authors of the same business.

    ``scored`` has one row per review, with the dump's columns and a ``prediction``. It is scanned
    twice, so it should be materialized.
    """
    user_reviews = scored.dropna(subset="user_id")
    daily_counts = user_reviews.groupBy("user_id", "date").agg(
        F.count("*").alias("n"),
        F.count(valid_stars_or_null()).alias("n_rated"),
        F.count_if(F.col("stars").isin(1, 5)).alias("n_extreme"),
        F.count_if(is_deceptive("prediction")).alias("n_flagged"),
    )
    user_stats = daily_counts.groupBy("user_id").agg(
        F.sum("n").alias("n_reviews"),
        F.max(F.when(F.col("date").isNotNull(), F.col("n")).otherwise(0)).alias(
            "max_per_day"
        ),
        F.min("date").alias("first_day"),
        F.try_divide(F.sum("n_extreme"), F.sum("n_rated")).alias("extreme_share"),
        F.sum("n_flagged").alias("n_deceptive"),
    )
    return (
        user_stats.join(_compute_rating_deviations(user_reviews), "user_id", "left")
        .join(users.select("user_id", "member_since"), "user_id", "left")
        .select(
            "user_id",
            "n_reviews",
            "max_per_day",
            F.datediff("first_day", "member_since").alias("first_review_days"),
            "extreme_share",
            "avg_deviation",
            "n_deceptive",
        )
    )


def _compute_rating_deviations(user_reviews: DataFrame) -> DataFrame:
    rated = user_reviews.filter(is_rated()).dropna(subset="business_id")
    user_business_totals = rated.groupBy("user_id", "business_id").agg(
        F.count("*").alias("n_own"), F.sum("stars").alias("own_sum"), *star_counts()
    )
    business_totals = rated.groupBy("business_id").agg(
        F.count("*").alias("n_all"), F.sum("stars").alias("all_sum")
    )
    others_mean = F.expr("try_divide(all_sum - own_sum, n_all - n_own)")
    deviation_sum = sum(
        F.col(f"n_{stars}") * F.abs(stars - others_mean) for stars in STAR_VALUES
    )
    return (
        lookup_join(user_business_totals, business_totals, "business_id")
        .filter(others_mean.isNotNull())
        .groupBy("user_id")
        .agg((F.sum(deviation_sum) / F.sum("n_own")).alias("avg_deviation"))
    )
