"""Token-level classifier reports: deception indicators and out-of-vocabulary rates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.labels import GENUINE, is_deceptive, is_genuine
from starsift.functions.ratings import pooled_mean
from starsift.functions.text import tokenize
from starsift.operators.classifier import SOLVER_PARTITIONS, repartition_for_solver
from starsift.operators.evaluation import has_both_classes
from starsift.operators.features import MIN_DOC_FREQ
from starsift.operators.joins import vocabulary_join
from starsift.operators.ranking import with_exclusive_prefix_sum
from starsift.operators.reviews import deduplicate_reviews
from starsift.scratch import checkpoint, materialize

_PADDING_VALUE = 1e20
_FEATURES_PER_PADDING_ROW = 4096


def token_contrast(examples: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Compute the smoothed deceptive-to-genuine likelihood ratio of each frequent token."""
    n_deceptive = F.count_if(is_deceptive()).alias("n_deceptive")
    n_genuine = F.count_if(is_genuine()).alias("n_genuine")
    class_sizes = examples.agg(F.struct(n_deceptive, n_genuine)).scalar()
    deceptive_rate, genuine_rate = (
        (F.col(name) + 1) / (class_sizes[name] + 2)
        for name in ("n_deceptive", "n_genuine")
    )
    return (
        examples.select(
            "label", F.explode(F.array_distinct(tokenize("review"))).alias("token")
        )
        .groupBy("token")
        .agg(n_deceptive, n_genuine)
        .filter(F.col("n_deceptive") + F.col("n_genuine") >= min_doc_freq)
        .withColumn("ratio", deceptive_rate / genuine_rate)
    )


def fit_token_odds_ratios(
    examples: DataFrame,
    penalty: float = 0.005,
    min_doc_freq: int = MIN_DOC_FREQ,
    n_partitions: int = SOLVER_PARTITIONS,
    max_steps: int = 10_000,
) -> DataFrame:
    """Estimate each frequent token's odds ratio for the genuine class.

    Fits a logistic regression on unhashed, unscaled binary presence features, with an L2 term of
    ``penalty`` times the sum of squared weights. The solver receives only feature indices, not
    token strings. Returns no rows unless both classes are present. Raises ``RuntimeError`` if the
    fit does not converge within ``max_steps`` iterations.
    """
    doc_freq = (F.col("n_deceptive") + F.col("n_genuine")).alias("doc_freq")
    frequent = token_contrast(examples, min_doc_freq).select(
        "token", doc_freq, F.lit(0).alias("all")
    )
    indexed = with_exclusive_prefix_sum(
        frequent, "all", ["token"], F.lit(1), "feature"
    ).drop("all")
    vocabulary = materialize(indexed, "vocabulary")
    weights = np.zeros(0)
    if has_both_classes(examples) and not vocabulary.isEmpty():
        training_data = checkpoint(
            repartition_for_solver(
                _build_presence_vectors(examples, vocabulary), n_partitions
            )
        )
        weights = _fit_weights(training_data, penalty, max_steps)
    odds_ratios = pa.table(
        {"feature": np.arange(len(weights)), "odds_ratio": np.exp(weights)}
    )
    return vocabulary.join(
        examples.sparkSession.createDataFrame(odds_ratios), "feature"
    ).drop("feature")


def unseen_tokens_by_year(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count out-of-vocabulary token occurrences and reviews with no known tokens, per year."""
    tokens = deduplicate_reviews(reviews, "date").select(
        "review_id",
        F.year("date").alias("year"),
        F.explode_outer(tokenize("text")).alias("token"),
    )
    per_review = (
        vocabulary_join(tokens, vocabulary, "token", "doc_freq", "left")
        .groupBy("review_id", "year")
        .agg(
            F.count("token").alias("n"),
            (F.count("token") - F.count("doc_freq")).alias("unseen"),
        )
    )
    return per_review.groupBy("year").agg(
        F.count("*").alias("n_reviews"),
        F.sum("n").alias("n_tokens"),
        F.sum("unseen").alias("n_unseen"),
        pooled_mean("unseen", "n").alias("unseen_share"),
        F.count_if(F.col("unseen") == F.col("n")).alias("n_blind"),
    )


def _fit_weights(
    training_data: DataFrame, penalty: float, max_steps: int
) -> np.ndarray:
    # MLlib scales the L2 term by 1/2, so double regParam to compensate.
    model = LogisticRegression(
        regParam=2 * penalty,
        standardization=False,
        weightCol="weight",
        tol=1e-14,
        maxIter=max_steps,
    ).fit(training_data)
    if model.summary.totalIterations >= max_steps:
        raise RuntimeError(f"the token weights did not converge in {max_steps} steps")
    return model.coefficients.toArray()


def _build_presence_vectors(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode the examples as sparse vectors and append padding rows to speed up convergence.

    MLlib scales each feature by its standard deviation even with ``standardization=False``. This
    makes the penalty on rare tokens very steep, so the iteration count grows with the corpus. The
    padding rows add 0.1 to every feature's variance to even out the scales. Their sample weight is
    so small that their effect on any coefficient is below 1e-20.
    """
    n_features = vocabulary.count()
    n_examples, max_user_id = examples.agg(F.count("*"), F.max("user_id")).first()
    token = F.explode_outer(F.array_distinct(tokenize("review"))).alias("token")
    tokens = examples.select("user_id", "label", token)
    indexed_tokens = vocabulary_join(tokens, vocabulary, "token", "doc_freq", "left")
    vectors = indexed_tokens.groupBy("user_id", "label").agg(
        _collect_sparse_vector(n_features, 1.0)
    )
    padding_user_id = (
        max_user_id + 1 + F.floor(F.col("feature") / _FEATURES_PER_PADDING_ROW)
    )
    padding_rows = vocabulary.groupBy(padding_user_id).agg(
        F.lit(GENUINE),
        _collect_sparse_vector(n_features, _PADDING_VALUE),
        F.lit(n_examples * 0.1 / _PADDING_VALUE**2),
    )
    return vectors.withColumn("weight", F.lit(1.0)).union(padding_rows)


def _collect_sparse_vector(n_features: int, value: float) -> Column:
    """Aggregate a group's ``feature`` indices into a sparse vector with ``value`` at each index."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(n_features).alias("size"),
        F.sort_array(F.collect_list("feature")).alias("indices"),
        F.array_repeat(F.lit(value), F.count("feature").cast("int")).alias("values"),
    )
    # Spark has no SQL function to construct a sparse vector, but it can parse one from JSON.
    vector_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
        "vector"
    ].alias("features")
