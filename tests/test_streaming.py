"""Tests for streaming jobs with late data, duplicates and mid-batch failures."""

from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from starsift.cli import main
from starsift.operators.classifier import Settings
from starsift.operators.terms import Lexicon
from starsift.plans import streams, streams_sql
from starsift.plans.dataset import SCHEMAS, Dataset
from starsift.sources.feed import read_records
from starsift.sources.store import Store
from starsift.streaming import classification, ingest, refresh, totals
from starsift.streaming.runner import StreamRunner
from tests.odd_data import write_dataset
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_feed_row,
    make_df,
    collect_sorted_rows,
    sample_dir,
    stopping_at,
)


class StreamSourceDir:
    """A streaming source directory that tests append to one file at a time."""

    def __init__(self, spark, data_dir):
        self._folder = data_dir
        self._data = Dataset(spark, write_dataset(data_dir, {}))

    def stream(self, table):
        return self._data.stream(table, files_per_batch=100)

    def add(self, table, *rows):
        table_dir = self._folder / f"{table}.parquet"
        staging_path = table_dir / "_draft"
        pq.write_table(make_arrow_table(SCHEMAS[table], rows), staging_path)
        staging_path.rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )

    def add_reviews_to_feed(self, *rows):
        self.add(
            "feed_lines",
            *(make_feed_row(n, ts, "review", line) for n, ts, line in rows),
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSourceDir(spark, tmp_path / "inbox")


@pytest.fixture
def runner(store):
    return StreamRunner(store, state_partitions=2)


def version(review_id, business_id, stars=None, text=None):
    return {
        "review_id": review_id,
        "business_id": business_id,
        "stars": stars,
        "text": text,
    }


def test_late_older_version_does_not_overwrite_newer(spark, inbox, runner, store):
    zip_codes_df = make_df(
        spark, "business_id string, zip_code string", [("b", "01000")]
    )
    start = partial(
        ingest.start_review_upserts, runner, inbox.stream("feed_lines"), zip_codes_df
    )
    # The truncated JSON line is synthetic test data.
    inbox.add_reviews_to_feed(
        (1, "2018-07-02", version("r", "b", 5)), (2, "2018-07-02", '{"rev')
    )
    with stopping_at(ingest.QUARANTINE.name, after_write=True):
        start().awaitTermination()
    inbox.add_reviews_to_feed(
        (3, "2018-07-01", version("r", "b", 1)),
        (4, "2018-07-03", version("r", "elsewhere", 2)),
    )
    start().awaitTermination()
    assert collect_sorted_rows(
        store.read(ingest.LIVE_REVIEW).select("zip_code", "r_stars")
    ) == [("01000", 5)]
    assert collect_sorted_rows(
        store.read(ingest.QUARANTINE).select("line_id", "reason")
    ) == [(2, "not_object")]


def test_replayed_batch_and_late_duplicate_are_not_double_counted(
    spark, inbox, runner, store
):
    lexicon = Lexicon(None, make_df(spark, "word string", [("the",)]))
    start = partial(totals.start_term_counts, runner, inbox.stream("reviews"), lexicon)
    first_review = ("r1", "b", None, "The soup, the SOUP", None, None)
    inbox.add("reviews", first_review)
    with stopping_at(totals.TERM_COUNTS.name, after_write=True):
        start().awaitTermination()
    inbox.add("reviews", first_review, ("r2", "b", None, "cold soup", None, None))
    start().awaitTermination()
    assert collect_sorted_rows(store.read(totals.TERM_COUNTS)) == [
        ("b", "cold", 1),
        ("b", "soup", 3),
    ]


def test_very_late_review_is_aggregated_by_event_month(spark, inbox, runner, store):
    restaurants_df = make_df(spark, "b_id string", [("b",)])
    start = partial(
        totals.start_monthly_ratings, runner, inbox.stream("reviews"), restaurants_df
    )
    old_review = ("r1", "b", None, None, 5, date(2010, 1, 31))
    inbox.add("reviews", old_review, ("r2", "b", None, None, 1, date(2018, 6, 1)))
    with stopping_at(totals.MONTHLY_RATINGS.name, after_write=True):
        start().awaitTermination()
    inbox.add("reviews", old_review, ("r3", "b", None, None, 2, date(2010, 1, 1)))
    start().awaitTermination()
    assert collect_sorted_rows(store.read(totals.MONTHLY_RATINGS)) == [
        ("b", date(2010, 1, 1), 0, 1, 0, 0, 1, 3.5),
        ("b", date(2018, 6, 1), 1, 0, 0, 0, 0, 1.0),
    ]


def test_updates_reassign_ratings_between_businesses_across_restarts(
    spark, inbox, runner, store
):
    reviews = [
        ("moved", "a", 5),
        ("moved", "a", 5),
        ("spoilt", "b", 4),
        ("kept", "b", 2),
    ]
    snapshot_df = make_df(
        spark, "review_id string, business_id string, stars int", reviews
    )
    start = partial(
        totals.start_current_ratings, runner, inbox.stream("feed_lines"), snapshot_df
    )
    start().awaitTermination()
    assert collect_sorted_rows(totals.current_ratings(store)) == [
        ("a", 1, 5.0),
        ("b", 2, 3.0),
    ]
    inbox.add_reviews_to_feed(
        (1, "2018-07-02", version("moved", "b", 3)),
        (2, "2018-07-02", version("spoilt", "b", "x")),
    )
    for spec in (totals.RATING_TOTALS, totals.REVIEW_VERSIONS):
        with stopping_at(spec.name, after_write=True):
            start().awaitTermination()
    inbox.add_reviews_to_feed((3, "2018-07-01", version("moved", "c", 1)))
    start().awaitTermination()
    assert collect_sorted_rows(totals.current_ratings(store)) == [("b", 2, 2.5)]


def test_text_and_label_join_regardless_of_arrival_order(inbox, runner, store):
    input_streams = inbox.stream("content_lines"), inbox.stream("label_lines")
    inbox.add("content_lines", (1, "7 01 2010-1-1 text first"))
    inbox.add("label_lines", (1, "8 2 5 -1 2018-1-1"))
    classification.start_label_join(runner, *input_streams).awaitTermination()
    assert classification.read_pairs(store).isEmpty()
    inbox.add(
        "content_lines",
        (2, "8 2 2018-01-01 label first"),
        (3, "8 3 2018-1-1 unlabelled"),
    )
    inbox.add("label_lines", (2, "7 1 4 1 2010-01-01"))
    classification.start_label_join(runner, *input_streams).awaitTermination()
    pairs_df = classification.read_pairs(store).select("review", "label")
    assert collect_sorted_rows(pairs_df) == [("label first", 0.0), ("text first", 1.0)]


def test_query_with_trigger_interval_keeps_running(inbox, store):
    runner = StreamRunner(store, interval="100 milliseconds", state_partitions=2)
    query = ingest.start_feed_health(runner, inbox.stream("feed_lines"))
    try:
        for line_id, day in enumerate(["2018-07-02", "2018-07-03"]):
            record = {"review_id": "r", "date": day}
            inbox.add_reviews_to_feed((line_id, "2018-07-10 09:59", record))
            query.processAllAvailable()
            expected_row = (datetime(2018, 7, 10, 9), "review", line_id + 1, 0, 1)
            assert collect_sorted_rows(store.read(ingest.FEED_HEALTH)) == [expected_row]
    finally:
        query.stop()


@pytest.mark.parametrize("layout", ["folders", "single files"])
def test_stream_runs_from_cli(spark, odd_dir, tmp_path, layout):
    data_dir = odd_dir if layout == "folders" else sample_dir("sf0.001")
    main(["stream", "feed-health", data_dir, "--store", str(tmp_path)])
    health_df = Store(spark, str(tmp_path)).read(ingest.FEED_HEALTH)
    assert_matches_sql(health_df, streams_sql.STREAM_FEED_HEALTH, data_dir)


@pytest.mark.parametrize(
    ("auc", "live_auc", "accepted"),
    [
        (None, None, False),
        (0.55, None, False),
        (0.7, None, True),
        (0.895, 0.9, True),
        (0.8, 0.9, False),
    ],
)
def test_default_policy_validates_holdout_auc(auc, live_auc, accepted):
    assert refresh.DEFAULT_POLICY.accepts(auc, live_auc) is accepted


def test_small_batch_extends_corpus_without_refit(inbox, runner, store):
    policy = refresh.RefreshPolicy(Settings(max_iterations=1))
    input_streams = inbox.stream("content_lines"), inbox.stream("label_lines")
    for user_ids in (range(40), range(40, 43)):
        inbox.add("content_lines", *((n, f"{n} 1 2014-1-1 plain") for n in user_ids))
        inbox.add("label_lines", *((n, f"{n} 1 5 1 2014-1-1") for n in user_ids))
        refresh.start_refitting(runner, *input_streams, policy).awaitTermination()
    assert store.read(refresh.CORPUS).count() == 43
    assert collect_sorted_rows(
        store.read(refresh.MODEL_VERSIONS).select("version", "n_examples")
    ) == [(0, 40)]


def test_live_scoring_uses_only_promoted_model_versions(inbox, runner, store):
    policy = refresh.RefreshPolicy(
        Settings(reg=0.1, deceptive_weight=1, max_iterations=5)
    )
    input_streams = inbox.stream("content_lines"), inbox.stream("label_lines")
    refit = partial(refresh.start_refitting, runner, *input_streams, policy)

    def add_training_examples(user_ids, deceptive_text):
        texts = [deceptive_text, "plain", "plain"]
        labels = [-1, 1, 1]
        inbox.add(
            "content_lines", *((n, f"{n} 1 2014-1-1 {texts[n % 3]}") for n in user_ids)
        )
        inbox.add(
            "label_lines", *((n, f"{n} 1 5 {labels[n % 3]} 2014-1-1") for n in user_ids)
        )

    add_training_examples(range(90), deceptive_text="plain")
    refit().awaitTermination()
    with pytest.raises(RuntimeError, match="no model version"):
        refresh.start_live_scoring(runner, inbox.stream("feed_lines"))

    add_training_examples(range(100, 400), deceptive_text="plain amazing")
    with stopping_at(refresh.MODEL_VERSIONS.name, after_write=True):
        refit().awaitTermination()
    interval_runner = StreamRunner(store, interval="100 milliseconds")
    scoring_query = refresh.start_live_scoring(
        interval_runner, inbox.stream("feed_lines")
    )
    try:
        inbox.add_reviews_to_feed(
            (1, "2018-07-01", version("r", "b", text="plain magical"))
        )
        scoring_query.processAllAvailable()
        add_training_examples(range(400, 900), deceptive_text="plain magical")
        refit().awaitTermination()
        inbox.add_reviews_to_feed(
            (2, "2018-07-02", version("r", "b", text="plain magical"))
        )
        scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()
    history_df = refresh.version_history(store)
    assert collect_sorted_rows(history_df.drop("n_holdout", "auc", "live_auc")) == [
        (0, 90, False, 0, 0),
        (1, 390, True, 1, 0),
        (2, 890, True, 1, 1),
    ]


def test_refreshed_model_scores_every_record_once(spark, odd_dir):
    history = streams.stream_refresh_model(spark, odd_dir).collect()
    n_records = read_records(Dataset(spark, odd_dir)["feed_lines"], "review").count()
    assert sum(row.n_scored for row in history) == n_records
    assert all(row.promoted and row.auc >= 0.6 for row in history if row.n_scored)
