"""Streaming queries for the classifier: scoring incoming reviews and joining texts with labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.classifier import score_reviews
from starsift.operators.examples import join_labels
from starsift.sources.corpus import read_labels, read_texts
from starsift.sources.feed import read_records
from starsift.sources.store import Store
from starsift.streaming.runner import StreamRunner

SCORE_COLUMNS = "line_id bigint, review_id string, business_id string, p_genuine double, prediction double"
_PAIR_COLUMNS = (
    "content_line_id bigint, label_line_id bigint, user_id bigint, prod_id bigint, date date, "
    "review string, label double"
)
_SCORES = "review_scores"
_PAIRS = "labelled_pairs"


def score_feed(model: PipelineModel, feed: DataFrame) -> DataFrame:
    """Score every review record in the feed, including each version of the same review."""
    scored_df = score_reviews(model, read_records(feed, "review"), "text")
    return scored_df.select(
        "line_id", "review_id", "business_id", "p_genuine", "prediction"
    )


def start_scoring(
    runner: StreamRunner, feed: DataFrame, model: PipelineModel
) -> StreamingQuery:
    """Start a stateless, inference-only query that appends the score of each incoming review."""
    return runner.append(_SCORES, score_feed(model, feed))


def read_scores(store: Store) -> DataFrame:
    """Read all scores written by :func:`start_scoring`."""
    return store.spark.read.schema(SCORE_COLUMNS).parquet(store.path(_SCORES))


def start_label_join(
    runner: StreamRunner, content_lines: DataFrame, label_lines: DataFrame
) -> StreamingQuery:
    """Join the text and label streams on user, date and product, and append the matched pairs.

    Either side may arrive arbitrarily late, so both are retained in the join state indefinitely.
    """
    pairs = join_labels(read_texts(content_lines), read_labels(label_lines))
    return runner.append(_PAIRS, pairs)


def read_pairs(store: Store) -> DataFrame:
    """Read all labelled pairs written by :func:`start_label_join`."""
    return store.spark.read.schema(_PAIR_COLUMNS).parquet(store.path(_PAIRS))
