"""Plans that backfill the streaming jobs from a dataset's tables.

The tables are replayed in batches. The job processes each batch and stops, then resumes from its
checkpoint for the next one. Each plan returns the final stored result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.classifier import load_model
from starsift.plans.dataset import Dataset, create_scratch_store
from starsift.scratch import short_lived_scratch
from starsift.sources.feed import ARRIVAL_ORDER
from starsift.sources.store import Store
from starsift.streaming import classification, ingest, refresh, totals
from starsift.streaming.replay import Replay
from starsift.streaming.runner import StreamRunner


def stream_review_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reviews from the streaming feed and return the stored reviews."""
    data = Dataset(spark, data_dir)
    zip_codes = data.restaurant_zip_codes
    store = _run_backfill(
        ingest.start_review_upserts, data["feed_lines"], zip_codes=zip_codes
    )
    return store.read(ingest.LIVE_REVIEW).drop(*ARRIVAL_ORDER)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of feed lines, rejected lines and late-arriving reviews."""
    store = _run_backfill(
        ingest.start_feed_health, Dataset(spark, data_dir)["feed_lines"]
    )
    return store.read(ingest.FEED_HEALTH)


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each business's term counts from the review stream."""
    data = Dataset(spark, data_dir)
    store = _run_backfill(
        totals.start_term_counts, data["reviews"], lexicon=data.lexicon()
    )
    return store.read(totals.TERM_COUNTS)


def stream_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's monthly star distribution, handling late and duplicate reviews."""
    data = Dataset(spark, data_dir)
    ratings = data["reviews"].drop("text", "user_id")
    store = _run_backfill(
        totals.start_monthly_ratings, ratings, restaurants=data.restaurants
    )
    return store.read(totals.MONTHLY_RATINGS)


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each business's overall rating using the latest version of each review."""
    data = Dataset(spark, data_dir)
    store = _run_backfill(
        totals.start_current_ratings, data["feed_lines"], dump=data["reviews"]
    )
    return totals.current_ratings(store)


def stream_score_reviews(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each incoming review record with the saved model."""
    data = Dataset(spark, data_dir, model_path)
    model = load_model(data.saved_model)
    store = _run_backfill(classification.start_scoring, data["feed_lines"], model=model)
    return classification.read_scores(store)


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the training text stream to the label stream."""
    data = Dataset(spark, data_dir)
    store = _run_backfill(
        classification.start_label_join, data["content_lines"], data["label_lines"]
    )
    return classification.read_pairs(store)


def stream_refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the classifier as labels arrive and return its version and scoring history."""
    data = Dataset(spark, data_dir)
    replay = Replay(data["content_lines"], data["label_lines"], data["feed_lines"])
    content_lines, label_lines, feed = replay.streams
    runner = StreamRunner(
        create_scratch_store(spark), state_partitions=replay.state_partitions
    )
    for _ in replay.deliveries():
        refresh.start_refitting(runner, content_lines, label_lines).awaitTermination()
        # Feed lines stay unprocessed in the source until a model version passes validation.
        if refresh.get_live_version(runner.store) is not None:
            refresh.start_live_scoring(runner, feed).awaitTermination()
    return refresh.version_history(runner.store)


def _run_backfill(
    start: Callable[..., StreamingQuery], *tables: DataFrame, **options: object
) -> Store:
    store = create_scratch_store(tables[0].sparkSession)
    with short_lived_scratch():
        replay = Replay(*tables)
        runner = StreamRunner(store, state_partitions=replay.state_partitions)
        for _ in replay.deliveries():
            start(runner, *replay.streams, **options).awaitTermination()
    return store
