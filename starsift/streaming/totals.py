"""Per-business term counts and ratings, updated incrementally as reviews and edits arrive.

Duplicates can arrive arbitrarily late, so previously seen IDs stay in state without a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.ratings import is_rated, star_counts
from starsift.operators.joins import lookup_join
from starsift.operators.reviews import select_business_texts, select_rated_reviews
from starsift.operators.terms import Lexicon, aggregate_per_business, term_counts
from starsift.scratch import materialize
from starsift.sources.feed import ARRIVAL_ORDER, read_records
from starsift.sources.store import Store, TableSpec
from starsift.streaming.runner import StreamRunner

TERM_COUNTS = TableSpec(
    "term_counts",
    "business_id string, term string, n bigint",
    key=("business_id", "term"),
    additive=True,
    sort_by=("business_id",),
)

MONTHLY_RATINGS = TableSpec(
    "monthly_ratings",
    "business_id string, month date, n_1 bigint, n_2 bigint, n_3 bigint, n_4 bigint, n_5 bigint, "
    "avg_stars double",
    key=("business_id", "month"),
)

# The current rating of each review. Rows from the dump have null arrival columns, so any feed
# record supersedes them.
REVIEW_VERSIONS = TableSpec(
    "review_versions",
    "review_id string, business_id string, stars int, arrived_at timestamp_ntz, line_id bigint",
    key=("review_id",),
    version=ARRIVAL_ORDER,
    sort_by=("review_id",),
)

RATING_TOTALS = TableSpec(
    "rating_totals",
    "business_id string, n_reviews bigint, star_sum bigint",
    key=("business_id",),
    additive=True,
)


def start_term_counts(
    runner: StreamRunner, reviews: DataFrame, lexicon: Lexicon
) -> StreamingQuery:
    """Start a query that maintains term counts across each business's reviews.

    There are far more count rows than reviews, so they are kept out of the state store. Each
    micro-batch adds its counts to the table and records its batch ID, making replays idempotent.
    """
    counts_table = runner.store.table(TERM_COUNTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.progress() == str(batch_id):
            # A replayed batch must still be consumed so its IDs reach the deduplication state.
            batch_df.count()
        else:
            # Materialize the batch to avoid rerunning deduplication on every read.
            texts_df = materialize(
                batch_df.select("business_id", "text"), "new-reviews"
            )
            batch_counts = aggregate_per_business(
                texts_df, lambda df: term_counts(df, lexicon)
            )
            counts_table.upsert(batch_counts, progress=str(batch_id), unique=True)

    review_texts = reviews.select("review_id", "business_id", "text")
    return runner.each_batch(
        TERM_COUNTS.name, select_business_texts(review_texts), write_batch
    )


def start_monthly_ratings(
    runner: StreamRunner, reviews: DataFrame, restaurants: DataFrame
) -> StreamingQuery:
    """Start a query that maintains each restaurant's star distribution by event-time month.

    Restaurants are joined to the updated monthly aggregates rather than the raw reviews, so even
    a hot business key contributes only a few rows to the join.
    """
    restaurant_ids = restaurants.select(F.col("b_id").alias("business_id"))
    ratings = reviews.select("review_id", "business_id", "stars", "date")
    monthly = (
        select_rated_reviews(ratings, "business_id", "date")
        .groupBy("business_id", F.trunc("date", "month").alias("month"))
        .agg(*star_counts(), F.avg("stars").alias("avg_stars"))
    )
    return runner.keep_current(
        lookup_join(monthly, restaurant_ids, "business_id"), MONTHLY_RATINGS
    )


def start_current_ratings(
    runner: StreamRunner, feed: DataFrame, dump: DataFrame
) -> StreamingQuery:
    """Start a query that maintains each business's overall rating, bootstrapped from ``dump``.

    An edit retracts the review's previous version from the totals and adds the new one. Totals
    are written before versions and record the batch ID, so a batch replayed after an interruption
    between the two writes is not double-counted.
    """
    versions = runner.store.table(REVIEW_VERSIONS)
    totals = runner.store.table(RATING_TOTALS)
    if versions.is_new():
        versions.upsert(dump.withColumns(dict.fromkeys(ARRIVAL_ORDER, F.lit(None))))
    if totals.is_new():
        totals.upsert(_to_rating_deltas(versions.read().withColumn("sign", F.lit(1))))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ratings = batch_df.select("review_id", "business_id", "stars", *ARRIVAL_ORDER)
        edits = materialize(ratings, "edits")
        if totals.progress() != str(batch_id):
            changelog = _build_rating_changelog(versions.lookup(edits), edits)
            totals.upsert(_to_rating_deltas(changelog), progress=str(batch_id))
        versions.upsert(edits)

    return runner.each_batch(
        RATING_TOTALS.name, read_records(feed, "review"), write_batch
    )


def current_ratings(store: Store) -> DataFrame:
    """Return the review count and mean rating of each business with a valid current review."""
    return (
        store.read(RATING_TOTALS)
        .filter(F.col("n_reviews") > 0)
        .withColumn("avg_stars", F.try_divide("star_sum", "n_reviews"))
        .drop("star_sum")
    )


def _build_rating_changelog(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each edited review's stored rating (``sign`` -1) and latest rating (``sign`` 1)."""
    versions = stored.withColumn("sign", F.lit(-1)).unionByName(
        edits.withColumn("sign", F.lit(1))
    )
    previous = F.max(
        F.when(F.col("sign") == -1, F.struct("business_id", "stars", "sign"))
    )
    latest = F.max_by(
        F.struct("business_id", "stars", F.lit(1).alias("sign")),
        F.struct(*ARRIVAL_ORDER),
    )
    changes = versions.groupBy("review_id").agg(F.array(previous, latest).alias("swap"))
    return changes.select(F.inline("swap"))


def _to_rating_deltas(ratings: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return ratings.filter(is_rated() & F.col("business_id").isNotNull()).select(
        "business_id",
        sign.alias("n_reviews"),
        (sign * F.col("stars")).alias("star_sum"),
    )
