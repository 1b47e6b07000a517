"""Tests for broadcast thresholds in lemma and stop word lookups on synthetic reviews."""

import pytest

from starsift.operators.terms import Lexicon, extract_review_terms
from starsift.session import BROADCAST_BYTES, using_settings
from tests.support import make_df, get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("own_limit", "shuffles"), [({}, False), ({BROADCAST_BYTES: "10"}, True)]
)
def test_shuffles_only_when_lexicon_exceeds_library_broadcast_limit(
    spark, own_limit, shuffles
):
    forms_df = make_df(
        spark,
        "form string, lemma string",
        [("pies", "pie"), ("odd", None), (None, "x")],
    )
    lexicon = Lexicon(
        forms_df, make_df(spark, "word string", [("THE",), ("the",), (None,)])
    )
    rows = [("a", "The odd pies"), ("b", None), ("c", ""), (None, "pie"), (None, "pie")]
    with using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1", **own_limit}
    ):
        terms_df = extract_review_terms(
            make_df(spark, "review_id string, text string", rows), lexicon
        )
        assert ("hashpartitioning(word#" in get_executed_plan(terms_df)) is shuffles
        assert collect_sorted_rows(terms_df) == [
            (None, "pie"),
            (None, "pie"),
            ("a", "odd"),
            ("a", "pie"),
        ]
