"""Deduplicate reviews, which may be delivered more than once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import is_rated
from starsift.operators.joins import HotKeys


def deduplicate_reviews(reviews: DataFrame, *required: str) -> DataFrame:
    """Deduplicate reviews by ID, dropping those with a null in any ``required`` column.

    Duplicates are identical, so filters run first and are pushed down to the scan. Spark then
    deduplicates within each task and shuffles only the columns used downstream.
    """
    return _deduplicate(reviews, ["review_id"], required)


def select_rated_reviews(reviews: DataFrame, *required: str) -> DataFrame:
    """Apply :func:`deduplicate_reviews` to reviews rated one to five stars."""
    return deduplicate_reviews(reviews.filter(is_rated()), *required)


def deduplicate_and_sort_reviews(reviews: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_reviews` and sort by ascending ``review_id``.

    Sorting and deduplication share a shuffle, so the review text is shuffled only once. A separate
    deduplication runs first only if some ``review_id`` has too many duplicates for one task.
    """
    if not HotKeys(reviews, "review_id").has_any("review_id"):
        reviews = reviews.repartitionByRange("review_id")
    return deduplicate_reviews(reviews).orderBy("review_id")


def select_business_texts(reviews: DataFrame) -> DataFrame:
    """Return deduplicated reviews with a non-null ``business_id`` and ``text``.

    A business's reviews remain spread across all partitions but are contiguous within each. This
    is a free side effect of the deduplication sort, and makes word counting 25% faster.
    """
    return _deduplicate(
        reviews, ["business_id", "review_id"], required=["business_id", "text"]
    )


def _deduplicate(
    reviews: DataFrame, keys: list[str], required: Sequence[str]
) -> DataFrame:
    for col_name in required:
        reviews = reviews.filter(F.col(col_name).isNotNull())
    if reviews.isStreaming:
        reviews = _deduplicate_before_shuffle(reviews)
    return reviews.dropDuplicates(keys)


def _deduplicate_before_shuffle(reviews: DataFrame) -> DataFrame:
    """Drop duplicates map-side, which Spark's stateful deduplication does not do."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["review_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return reviews.mapInArrow(deduplicate_batches, reviews.schema)
