"""Tests for out-of-vocabulary word counts on synthetic reviews."""

from starsift.reports.words import unknown_words
from tests.event_log import logged
from tests.support import make_df, collect_sorted_rows


def test_counts_reviews_per_word_without_grouping_by_review_and_word(spark):
    rows = [
        ("a", "Zorp zorp, the pie 4ever"),
        ("b", "blim zorp"),
        ("c", None),
        ("d", "!"),
    ]
    reviews_df = make_df(spark, "review_id string, text string", [*rows, rows[0]])
    vocab_df, stop_words_df = (
        make_df(spark, "word string", [(word,)]) for word in ("pie", "The")
    )
    with logged(spark) as event_log:
        unknown_word_rows = collect_sorted_rows(
            unknown_words(reviews_df, vocab_df, stop_words_df)
        )
    assert unknown_word_rows == [("blim", 1, 1, 2), ("zorp", 3, 2, 1)]
    assert not event_log.count_nodes("HashAggregate(keys=[review_id#", ", word#")
