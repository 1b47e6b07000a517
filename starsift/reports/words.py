"""Reports on each business's review text. Duplicate reviews count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import is_genuine
from starsift.functions.ratings import is_rated
from starsift.functions.text import tokenize_words
from starsift.operators.joins import lookup_join, vocabulary_join
from starsift.operators.ranking import top_k_per_group, with_exclusive_prefix_sum
from starsift.operators.reviews import (
    select_business_texts,
    deduplicate_reviews,
    select_rated_reviews,
)
from starsift.operators.rows import count_items
from starsift.operators.sizing import limit_text_partition_size
from starsift.operators.terms import (
    CLOUD_SIZE,
    Lexicon,
    aggregate_per_business,
    extract_review_terms,
    term_counts,
    top_terms,
)
from starsift.scratch import materialize


def word_clouds(
    reviews: DataFrame,
    lexicon: Lexicon,
    business_ids: list[str] | None = None,
    k: int = CLOUD_SIZE,
) -> DataFrame:
    """Return each business's ``k`` most frequent terms, with word cloud display weights.

    If given, ``business_ids`` restricts the businesses included. Unknown IDs produce no rows.
    """
    if business_ids is not None:
        reviews = reviews.filter(F.col("business_id").isin(business_ids))
    return top_terms(term_counts(select_business_texts(reviews), lexicon), k)


def concat_reviews(
    reviews: DataFrame, piece_size: int = 200, separator: str = ", "
) -> DataFrame:
    """Concatenate each business's review texts in ``review_id`` order into numbered chunks.

    The full document for the largest businesses would not fit in one row; concatenate the chunks
    in ``piece`` order to rebuild it. Positions are computed from IDs only, to avoid shuffling text.
    """
    texts = deduplicate_reviews(reviews, "business_id", "text")
    ids = texts.select("business_id", "review_id")
    positions = with_exclusive_prefix_sum(
        ids, "business_id", ["review_id"], F.lit(1), "position"
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("position", "text")))["text"]
    return (
        positions.join(texts.select("review_id", "text"), "review_id")
        .groupBy(
            "business_id",
            F.floor(F.col("position") / piece_size).cast("int").alias("piece"),
        )
        .agg(
            F.count("*").alias("n_reviews"),
            F.array_join(sorted_texts, separator).alias("document"),
        )
    )


def term_ratings(
    reviews: DataFrame, lexicon: Lexicon, min_reviews: int = 5
) -> DataFrame:
    """Compare the mean rating of reviews mentioning each term with the business's overall mean."""

    def aggregate_frequent_terms(texts: DataFrame) -> DataFrame:
        return (
            extract_review_terms(select_business_texts(texts), lexicon)
            .distinct()
            .groupBy("business_id", "term")
            .agg(F.count("*").alias("n_reviews"), F.avg("stars").alias("avg_stars"))
            .filter(F.col("n_reviews") >= min_reviews)
        )

    texts = reviews.filter(is_rated()).select(
        "business_id", "review_id", "stars", "text"
    )
    with limit_text_partition_size(reviews):
        term_stats = materialize(
            aggregate_per_business(texts, aggregate_frequent_terms), "term-ratings"
        )
    rated = select_rated_reviews(reviews, "business_id")
    business_means = rated.groupBy("business_id").agg(
        F.avg("stars").alias("business_avg_stars")
    )
    return lookup_join(term_stats, business_means, "business_id")


def distinctive_terms(reviews: DataFrame, lexicon: Lexicon, k: int = 10) -> DataFrame:
    """Return each business's top ``k`` terms by TF-IDF, treating each business as a document."""
    counts = materialize(
        term_counts(select_business_texts(reviews), lexicon), "term-counts"
    )
    n_docs = counts.agg(F.count_distinct("business_id")).scalar()
    doc_freqs = counts.groupBy("term").agg(F.count("*").alias("n_businesses"))
    scored = vocabulary_join(counts, doc_freqs, "term", "n_businesses").select(
        "business_id",
        "term",
        "n",
        "n_businesses",
        (F.col("n") * F.ln((n_docs + 1) / (F.col("n_businesses") + 1))).alias("score"),
    )
    return top_k_per_group(
        scored, ["business_id"], [F.round("score", 6).desc(), "term"], k
    )


def genuine_terms(scored: DataFrame, lexicon: Lexicon, min_count: int = 5) -> DataFrame:
    """Count each business's terms in all reviews and in genuine reviews only.

    ``scored`` must already be deduplicated.
    """
    return (
        extract_review_terms(scored.dropna(subset="business_id"), lexicon)
        .groupBy("business_id", "term")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_genuine("prediction")).alias("n_genuine"),
        )
        .filter(F.col("n") >= min_count)
    )


def unknown_words(
    reviews: DataFrame, known_words: DataFrame, stop_words: DataFrame, k: int = 1000
) -> DataFrame:
    """Return the ``k`` most frequent unknown words, excluding stop words and words with digits."""
    # Count within each row, so a task's aggregation state is per word, not per review and word.
    texts = deduplicate_reviews(reviews, "text").select("text")
    word_counts = count_items(
        texts, tokenize_words("text"), item="word", count="count"
    ).drop("text")
    excluded_words = known_words.union(stop_words.select(F.lower("word"))).distinct()
    order = [F.desc("n"), "word"]
    return (
        lookup_join(word_counts, excluded_words, "word", "left_anti")
        .groupBy("word")
        .agg(F.sum("count").alias("n"), F.count("*").alias("n_reviews"))
        .filter(~F.col("word").rlike(r"\d"))
        .orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )
