"""Plans for word clouds and other review text analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.extracts import publish_word_profiles
from starsift.operators import terms
from starsift.operators.reviews import select_business_texts, deduplicate_reviews
from starsift.plans.dataset import Dataset
from starsift.reports import words
from starsift.scratch import scratch_path
from starsift.sources.lemmas import dictionary_words


def business_word_cloud(
    spark: SparkSession, data_dir: str, business_id: str | None = None
) -> DataFrame:
    """Return the top 100 case-sensitive terms for a business (default: the most reviewed)."""
    data = Dataset(spark, data_dir)
    business_ids = (
        _get_most_reviewed_business_ids(data["reviews"])
        if business_id is None
        else [business_id]
    )
    return words.word_clouds(
        data["reviews"], data.lexicon(lowercase=False), business_ids
    )


def all_word_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each business's 100 most frequent terms (case-insensitive) for lookup."""
    data = Dataset(spark, data_dir)
    return publish_word_profiles(
        data["reviews"], data.lexicon(), scratch_path(spark, "profiles")
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term occurrences per business, treating line breaks as word separators."""
    data = Dataset(spark, data_dir)
    return terms.term_counts(
        select_business_texts(data["reviews"]), data.lexicon(keep_breaks=True)
    )


def concat_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each business's reviews in chunks of up to 200 reviews."""
    return words.concat_reviews(Dataset(spark, data_dir)["reviews"])


def lemmatize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's ordered words, lemmas, and lemmas with stop words removed."""
    data = Dataset(spark, data_dir)
    return terms.build_lemma_sequences(
        deduplicate_reviews(data["reviews"]), data.lexicon(lowercase=False)
    )


def business_term_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating of the reviews containing each term, per business."""
    data = Dataset(spark, data_dir)
    return words.term_ratings(data["reviews"], data.lexicon())


def distinctive_business_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten most distinctive terms, ranked by TF-IDF."""
    data = Dataset(spark, data_dir)
    return words.distinctive_terms(data["reviews"], data.lexicon())


def lemma_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent words missing from the lemma dictionary."""
    data = Dataset(spark, data_dir)
    known_words = dictionary_words(data["lemma_lines"])
    return words.unknown_words(data["reviews"], known_words, data["stop_words"])


def _get_most_reviewed_business_ids(reviews: DataFrame) -> list[str]:
    """Return a list containing the most-reviewed business's ID, or an empty list if none exists.

    The ID is collected to the driver so that a filter on it can be pushed down to the scan.
    """
    counts = deduplicate_reviews(reviews, "business_id").groupBy("business_id").count()
    return [
        row.business_id
        for row in counts.orderBy(F.desc("count"), "business_id").take(1)
    ]
