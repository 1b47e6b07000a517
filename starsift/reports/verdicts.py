"""Reports on reviews that the classifier has scored.

``scored`` rows have the review table's columns and a ``prediction``, unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.geography import income_band
from starsift.functions.labels import is_deceptive, is_genuine
from starsift.functions.ratings import (
    HIGH_STARS,
    LOW_STARS,
    is_high,
    is_low,
    is_rated,
    truncate_to_period,
    pooled_mean,
)
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import top_k_per_group


def deceptive_vs_genuine(
    scored: DataFrame, high_stars: int = HIGH_STARS, low_stars: int = LOW_STARS
) -> DataFrame:
    """Count high ratings predicted deceptive and low ratings predicted genuine, per business."""
    high = is_high("r_stars", high_stars)
    low = is_low("r_stars", low_stars)
    return scored.groupBy("business_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(high).alias("n_high"),
        F.count_if(low).alias("n_low"),
        F.count_if(high & is_deceptive("prediction")).alias("n_deceptive_high"),
        F.count_if(low & is_genuine("prediction")).alias("n_genuine_low"),
    )


def genuine_ratings(scored: DataFrame, period: str = "year") -> DataFrame:
    """Compute each business's mean rating by period, for all reviews and for genuine ones only."""
    genuine_stars = F.when(is_genuine("prediction"), F.col("r_stars"))
    return (
        scored.filter(is_rated("r_stars") & F.col("r_date").isNotNull())
        .groupBy("business_id", truncate_to_period("r_date", period))
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("r_stars").alias("avg_stars"),
            F.count(genuine_stars).alias("n_genuine"),
            F.avg(genuine_stars).alias("avg_genuine_stars"),
        )
    )


def flagged_share_by_income(scored: DataFrame, income: DataFrame) -> DataFrame:
    """Compute the share of reviews flagged as deceptive, per state and area income band."""
    business_counts = scored.groupBy("business_id", "zip_code").agg(
        F.count("*").alias("n"), F.count_if(is_deceptive("prediction")).alias("flagged")
    )
    bands = income.dropna(subset="avg_income").select(
        "zip_code", "state", income_band(F.col("avg_income")).alias("income_band")
    )
    return (
        lookup_join(business_counts, bands, "zip_code")
        .groupBy("state", "income_band")
        .agg(
            F.count("*").alias("n_restaurants"),
            F.sum("n").alias("n_reviews"),
            F.sum("flagged").alias("n_deceptive"),
            pooled_mean("flagged", "n").alias("deceptive_share"),
        )
    )


def most_suspicious_reviews(scores: DataFrame, k: int = 5) -> DataFrame:
    """Return each business's ``k`` reviews with the lowest ``p_genuine``, and its review count.

    ``scores`` has ``review_id``, ``business_id``, ``stars`` and ``p_genuine``. It is scanned twice,
    so it should be materialized.
    """
    counts = scores.groupBy("business_id").agg(F.count("*").alias("n_reviews"))
    return (
        top_k_per_group(scores, ["business_id"], ["p_genuine", "review_id"], k)
        .join(counts, "business_id")
        .select("business_id", "rank", "n_reviews", "review_id", "stars", "p_genuine")
    )
