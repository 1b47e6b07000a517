"""Tests for per-business term aggregations on synthetic reviews."""

import pytest

from starsift.jobs.extracts import publish_word_profiles
from starsift.operators.terms import Lexicon
from starsift.reports.words import term_ratings
from starsift.session import TEXT_BYTES_PER_TASK, using_settings
from starsift.streaming.runner import StreamRunner
from starsift.streaming.totals import TERM_COUNTS, start_term_counts
from tests.event_log import logged
from tests.support import make_df, collect_sorted_rows

REVIEWS_SCHEMA = "review_id string, business_id string, stars int, text string"

EDGE_CASE_REVIEWS = [
    *[("a", "diner", 5, "The pies, the PIE and soup")] * 3,
    ("b", "diner", 2, "cold pie"),
    ("c", "diner", 2, None),
    ("d", "diner", None, "pie"),
    *[(None, "cafe", 4, "soup")] * 2,
    ("e", "cafe", 1, ""),
    ("f", None, 3, "pie"),
    ("g", "silent", 3, None),
]

# On their own, the businesses above are all hot keys. Among many others, each fits in one task.
ALONE, AMONG_MANY = 0, 2000

# AQE would otherwise coalesce shuffles this small into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def lexicon(spark):
    lemmas = make_df(spark, "form string, lemma string", [("pies", "pie")])
    return Lexicon(lemmas, make_df(spark, "word string", [("THE",), ("and",)]))


def make_edge_case_reviews(spark, n_others):
    """Return ``EDGE_CASE_REVIEWS`` plus ``n_others`` businesses with one stop-word review each."""
    filler_rows = ((str(n), str(n), 3, "the") for n in range(n_others))
    return make_df(spark, REVIEWS_SCHEMA, [*EDGE_CASE_REVIEWS, *filler_rows])


def count_term_shuffles(run):
    return run.count_nodes("Exchange hashpartitioning(business_id#", ", term#")


@pytest.mark.parametrize("n_others", [ALONE, AMONG_MANY])
def test_term_ratings_on_edge_case_reviews(spark, lexicon, n_others):
    assert collect_sorted_rows(
        term_ratings(make_edge_case_reviews(spark, n_others), lexicon, min_reviews=1)
    ) == [
        ("cafe", "soup", 1, 4.0, 2.5),
        ("diner", "cold", 1, 2.0, 3.0),
        ("diner", "pie", 2, 3.5, 3.0),
        ("diner", "soup", 1, 5.0, 3.0),
    ]


def test_term_ratings_are_empty_for_empty_input(spark, lexicon):
    assert term_ratings(make_df(spark, REVIEWS_SCHEMA, []), lexicon).isEmpty()


def test_word_profiles_are_empty_for_empty_input(spark, lexicon, tmp_path):
    assert publish_word_profiles(
        make_df(spark, REVIEWS_SCHEMA, []), lexicon, str(tmp_path / "t")
    ).isEmpty()


def test_term_ratings_skip_term_shuffle_without_hot_keys(spark, lexicon):
    with logged(spark) as run:
        assert (
            term_ratings(
                make_edge_case_reviews(spark, AMONG_MANY), lexicon, min_reviews=2
            ).count()
            == 1
        )
    assert not count_term_shuffles(run)


def test_hot_business_and_duplicate_reviews_do_not_skew_tasks(spark, lexicon):
    reviews = spark.range(9000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 'copy', string(id)) AS review_id",
        "element_at(array('copied', 'busy', string(id % 300)), int(id % 3) + 1) AS business_id",
        "3 AS stars",
        "'cold soup' AS text",
    )
    with using_settings(
        spark, {TEXT_BYTES_PER_TASK: "4000", **NO_COALESCE_CONF}
    ), logged(spark) as run:
        counts = (
            term_ratings(reviews, lexicon, min_reviews=1).groupBy("n_reviews").count()
        )
        assert collect_sorted_rows(counts) == [(1, 2), (30, 200), (3000, 2)]
    shuffle_reads = (task["Task Metrics"]["Shuffle Read Metrics"] for task in run.tasks)
    assert max(metrics["Total Records Read"] for metrics in shuffle_reads) < 1500


@pytest.mark.parametrize(("n_others", "n_shuffles"), [(ALONE, 1), (AMONG_MANY, 0)])
def test_micro_batch_shuffles_terms_only_for_hot_businesses(
    spark, lexicon, store, tmp_path, n_others, n_shuffles
):
    make_edge_case_reviews(spark, n_others).write.parquet(
        input_dir := str(tmp_path / "inbox")
    )
    reviews = spark.readStream.schema(REVIEWS_SCHEMA).parquet(input_dir)
    runner = StreamRunner(store, state_partitions=2)
    with logged(spark) as run:
        start_term_counts(runner, reviews, lexicon).awaitTermination()
    # The second micro-batch contains only duplicates.
    make_edge_case_reviews(spark, ALONE).write.parquet(input_dir, mode="append")
    start_term_counts(runner, reviews, lexicon).awaitTermination()
    assert collect_sorted_rows(store.read(TERM_COUNTS)) == [
        ("cafe", "soup", 1),
        ("diner", "cold", 1),
        ("diner", "pie", 4),
        ("diner", "soup", 1),
    ]
    assert count_term_shuffles(run) == n_shuffles


@pytest.mark.parametrize("n_others", [ALONE, AMONG_MANY])
def test_word_profiles_on_edge_case_reviews(spark, lexicon, tmp_path, n_others):
    reviews = make_edge_case_reviews(spark, n_others)
    assert collect_sorted_rows(
        publish_word_profiles(reviews, lexicon, str(tmp_path / "t"), k=2)
    ) == [
        ("cafe", "soup", 1, 1, 1.0),
        ("diner", "cold", 1, 2, 0.25),
        ("diner", "pie", 4, 1, 1.0),
    ]


def test_word_profile_task_size_stays_bounded_as_input_grows(spark, lexicon, tmp_path):
    max_task_rows = []
    n_cores = spark.sparkContext.defaultParallelism
    for n_reviews in (200 * n_cores, 1000 * n_cores):
        reviews = spark.range(n_reviews).selectExpr(
            "string(id) AS review_id",
            "string(id DIV 2) AS business_id",
            "array_join(transform(sequence(1, 20), n -> hex(hash(id, n))), ' ') AS text",
        )
        with using_settings(
            spark, {TEXT_BYTES_PER_TASK: "18000", **NO_COALESCE_CONF}
        ), logged(spark) as run:
            profiles = publish_word_profiles(
                reviews, lexicon, str(tmp_path / str(n_reviews))
            )
        assert profiles.groupBy().sum("n").first()[0] == 20 * n_reviews
        max_task_rows.append(run.most_rows_written_by_a_task())
    assert max_task_rows[1] < 2 * max_task_rows[0]
