"""Feature engineering plans for the classifier: training examples, tokens and token weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.text import clean_text, tokenize
from starsift.operators.examples import mark_holdout, oversample, join_labels
from starsift.operators.features import (
    bucket_counts,
    idf_weights,
    build_vocabulary,
    tfidf_weights,
)
from starsift.operators.reviews import deduplicate_reviews
from starsift.plans.dataset import Dataset
from starsift.reports import tokens


def join_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join training texts to their labels on user, date and product."""
    data = Dataset(spark, data_dir)
    return join_labels(data.texts, data.labels)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled training examples, one per user."""
    return Dataset(spark, data_dir).examples


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% sample of the examples as the holdout set."""
    return mark_holdout(Dataset(spark, data_dir).examples.select("user_id", "label"))


def oversample_deceptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the training examples by adding three copies of each deceptive one."""
    oversampled = oversample(Dataset(spark, data_dir).examples)
    return oversampled.select("user_id", "copy_no", "label", "review")


def clean_and_tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenize each review, both with and without line breaks as token separators."""
    return deduplicate_reviews(Dataset(spark, data_dir)["reviews"]).select(
        "review_id",
        clean_text("text").alias("cleaned"),
        tokenize("text").alias("tokens"),
        tokenize("text", keep_breaks=True).alias("spaced_tokens"),
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each review's tokens into 65,536 buckets and return the sparse counts."""
    return bucket_counts(deduplicate_reviews(Dataset(spark, data_dir)["reviews"]))


def token_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's document frequency and IDF over all reviews."""
    return idf_weights(deduplicate_reviews(Dataset(spark, data_dir)["reviews"]), "text")


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per review, using document frequencies from the training texts."""
    data = Dataset(spark, data_dir)
    reviews = deduplicate_reviews(data["reviews"], "text")
    return tfidf_weights(reviews, build_vocabulary(data.texts, "review"))


def unseen_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly out-of-vocabulary rate of reviews against the training vocabulary."""
    data = Dataset(spark, data_dir)
    return tokens.unseen_tokens_by_year(
        data["reviews"], build_vocabulary(data.texts, "review")
    )


def deceptive_token_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each token's document frequency in deceptive and genuine examples."""
    return tokens.token_contrast(Dataset(spark, data_dir).stored_examples)
