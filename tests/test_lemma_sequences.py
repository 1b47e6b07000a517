"""Tests for word, lemma and term sequences of synthetic reviews, with and without a broadcast lexicon."""

import pytest
from pyspark.sql import functions as F

from starsift.operators.terms import Lexicon, build_lemma_sequences
from starsift.session import BROADCAST_BYTES, using_settings
from tests.event_log import logged
from tests.support import make_df, collect_sorted_rows

TEXTS_SCHEMA = "review_id string, text string"


@pytest.fixture
def lexicon(spark):
    forms = [
        ("pies", "pie"),
        ("was", "Être"),
        ("A", "grade"),
        ("pie", "tart"),
        ("odd", None),
    ]
    stop_words = make_df(
        spark, "word string", [("THE",), ("the",), ("être",), ("a",), (None,)]
    )
    return Lexicon(
        make_df(spark, "form string, lemma string", forms), stop_words, lowercase=False
    )


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_lemma_lookup_is_applied_once_and_preserves_word_order(
    spark, lexicon, broadcast_bytes
):
    texts = [
        ("a", None),
        ("b", "The pies,was A Pies odd pie"),
        ("c", "?!"),
        ("d", "the a"),
    ]
    with using_settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        rows = collect_sorted_rows(
            build_lemma_sequences(
                make_df(spark, TEXTS_SCHEMA, texts).coalesce(1), lexicon
            )
        )
    assert rows == [
        ("a", [], [], []),
        (
            "b",
            ["The", "pies", "was", "A", "Pies", "odd", "pie"],
            ["The", "pie", "Être", "grade", "Pies", "odd", "tart"],
            ["pie", "grade", "Pies", "odd", "tart"],
        ),
        ("c", [], [], []),
        ("d", ["the", "a"], ["the", "a"], []),
    ]


def test_empty_lexicon_preserves_all_words(spark):
    empty_lexicon = Lexicon(None, make_df(spark, "word string", []))
    sequences = build_lemma_sequences(
        make_df(spark, TEXTS_SCHEMA, [("a", "The pies"), ("b", "")]), empty_lexicon
    )
    assert collect_sorted_rows(sequences) == [
        ("a", *[["the", "pies"]] * 3),
        ("b", [], [], []),
    ]


def test_lemmatization_does_not_shuffle_or_spill_words(spark, lexicon):
    text = F.repeat(F.concat(F.lit("the pies "), F.col("id"), F.lit(" ")), 20)
    reviews = (
        spark.range(5000, numPartitions=2).select("id", text).toDF("review_id", "text")
    )
    with logged(spark) as metrics:
        assert (
            build_lemma_sequences(reviews, lexicon)
            .agg(F.sum(F.size("terms")))
            .first()[0]
            == 200_000
        )
    assert metrics.bytes_shuffled() + metrics.bytes_spilled() < 10_000
