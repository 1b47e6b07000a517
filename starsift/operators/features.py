"""Token counts and TF-IDF weights as plain tables for inspection and downstream tools."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import tokenize
from starsift.operators.joins import vocabulary_join
from starsift.operators.rows import count_items

N_BUCKETS = 65_536

# Tokens or buckets below this document frequency are treated as noise and get zero weight.
MIN_DOC_FREQ = 5


def bucket_counts(reviews: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Return each review's non-empty hash ``buckets``, ascending, with their token ``counts``.

    The buckets match those used by the classifier.
    """
    hashing_tf = HashingTF(inputCol="tokens", outputCol="vector", numFeatures=n_buckets)
    hashed = hashing_tf.transform(
        reviews.select("review_id", tokenize("text").alias("tokens"))
    )
    sparse_vector = F.unwrap_udt("vector")
    return hashed.select(
        "review_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        sparse_vector["indices"].alias("buckets"),
        sparse_vector["values"].cast("array<int>").alias("counts"),
    )


def idf_weights(
    texts: DataFrame, column: str, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Compute ``doc_freq`` and smoothed ``idf`` per ``token``, treating each row as a document."""
    n_docs = texts.agg(F.count("*")).scalar()
    doc_freq = F.col("doc_freq")
    idf = F.when(
        doc_freq >= min_doc_freq, F.ln((n_docs + 1) / (doc_freq + 1))
    ).otherwise(0.0)
    tokens = texts.select(F.explode(F.array_distinct(tokenize(column))).alias("token"))
    return (
        tokens.groupBy("token")
        .agg(F.count("*").alias("doc_freq"))
        .withColumn("idf", idf)
    )


def build_vocabulary(
    texts: DataFrame, column: str, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return the :func:`idf_weights` of tokens found in at least ``min_doc_freq`` documents."""
    return idf_weights(texts, column, min_doc_freq).filter(
        F.col("doc_freq") >= min_doc_freq
    )


def tfidf_weights(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute ``tf`` and TF-IDF ``weight`` for each in-vocabulary token of each distinct review.

    The IDF weights in ``vocabulary`` are not refitted, so reviews are weighted independently.
    """
    counts = count_items(reviews, tokenize("text"), item="token", count="tf")
    return vocabulary_join(counts, vocabulary, "token", "doc_freq").select(
        "review_id", "token", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )
