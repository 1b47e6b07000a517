"""Reports on the labelled corpus, using ground-truth deception labels rather than predictions.

``labelled`` has one row per review: ``user_id``, ``prod_id``, ``rating``, ``label`` and ``date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import is_deceptive, is_genuine
from starsift.functions.ratings import pooled_mean
from starsift.operators.joins import lookup_join
from starsift.operators.propagation import BipartiteSide, run_alternating_updates
from starsift.operators.ranking import with_exclusive_prefix_sum
from starsift.scratch import materialize


def summarise_product_years(labelled: DataFrame) -> DataFrame:
    """Summarise deceptive high ratings, genuine low ratings and means per product and year."""
    rating = F.col("rating")
    return labelled.groupBy("prod_id", F.year("date").alias("year")).agg(
        F.count("*").alias("n_reviews"),
        F.count_if(is_genuine()).alias("n_genuine"),
        F.count_if(is_deceptive() & (rating >= 4)).alias("n_deceptive_high"),
        F.count_if(is_genuine() & (rating <= 2)).alias("n_genuine_low"),
        *_mean_ratings(),
    )


def compute_rank_shifts(labelled: DataFrame) -> DataFrame:
    """Rank products by mean rating with and without deceptive reviews. Ties share a rank.

    Only distinct means are sorted, so a large group of ties, such as all products with a single
    five-star review, collapses to one row.
    """
    means = (
        labelled.groupBy("prod_id")
        .agg(*_mean_ratings())
        .dropna(subset="avg_genuine_rating")
    )
    products = materialize(means, "product-means")
    scores = {
        "rank_all": F.round("avg_rating", 9),
        "rank_genuine": F.round("avg_genuine_rating", 9),
    }
    score_counts = (
        products.withColumns(scores)
        .unpivot([], list(scores), "ranking", "score")
        .groupBy("ranking", "score")
        .count()
    )
    ranks = with_exclusive_prefix_sum(
        score_counts, "ranking", [F.desc("score")], F.col("count"), "n_better"
    )
    ranks = materialize(ranks, "ranks")
    for name, score in scores.items():
        ranking = ranks.filter(F.col("ranking") == name)
        ranking = ranking.select("score", (F.col("n_better") + 1).alias(name))
        products = lookup_join(
            products.withColumn("score", score), ranking, "score"
        ).drop("score")
    return products.withColumn("shift", F.col("rank_genuine") - F.col("rank_all"))


def deception_by_activity(labelled: DataFrame) -> DataFrame:
    """Compute the share of deceptive reviews by whole-star rating and author review count."""
    user_stars = labelled.groupBy(
        "user_id", F.floor("rating").cast("int").alias("stars")
    ).agg(F.count("*").alias("n"), F.count_if(is_deceptive()).alias("deceptive"))
    # After aggregation, each user's window partition has at most ten rows, one per whole rating.
    n_user_reviews = F.sum("n").over(Window.partitionBy("user_id"))
    activity_bucket = (
        F.when(n_user_reviews == 1, "1")
        .when(n_user_reviews <= 4, "2-4")
        .when(n_user_reviews <= 19, "5-19")
        .otherwise("20+")
    )
    return (
        user_stars.withColumn("activity", activity_bucket)
        .groupBy("activity", "stars")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n").alias("n_reviews"),
            F.sum("deceptive").alias("n_deceptive"),
            pooled_mean("deceptive", "n").alias("deceptive_share"),
        )
    )


def propagate_deception_risk(labelled: DataFrame, iterations: int = 10) -> DataFrame:
    """Propagate a ``risk`` score from 0 to 1 over the bipartite user-product review graph.

    A product's risk is the mean risk of its reviewers. A user's risk is the average of their own
    deceptive share and the mean risk of the products they reviewed.
    """
    edges = labelled.groupBy("user_id", "prod_id").agg(
        F.count("*").alias("n"), F.count_if(is_deceptive()).alias("deceptive")
    )
    prior = F.sum("deceptive") / F.sum("n")
    degree = F.count("*").alias("degree")
    products, users = run_alternating_updates(
        materialize(edges, "authorship"),
        first=BipartiteSide("prod_id", [degree, F.avg("value").alias("value")]),
        second=BipartiteSide(
            "user_id", [degree, ((prior + F.avg("value")) / 2).alias("value")]
        ),
        start=prior,
        iterations=iterations,
    )
    nodes = users.select(F.lit("user"), "*").union(
        products.select(F.lit("product"), "*")
    )
    return nodes.toDF("kind", "node_id", "degree", "risk")


def _mean_ratings() -> list[Column]:
    return [
        F.avg("rating").alias("avg_rating"),
        F.avg(F.when(is_genuine(), F.col("rating"))).alias("avg_genuine_rating"),
    ]
