"""Tests comparing batched feature hashing with MLlib's HashingTF on synthetic tokens."""

import random
import string

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array

from starsift.operators.classifier import (
    MODEL_INPUT,
    Settings,
    score_reviews,
    train_classifier,
)
from starsift.operators.hashing import hashed_counts
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("n_buckets", [7, 65_536])
def test_hashed_counts_match_mllib_hashing_tf(spark, n_buckets):
    rng = random.Random(1)
    alphabet = string.printable + "é語😀"
    tokens = ["".join(rng.choices(alphabet, k=size)) for size in [*range(40), 5001] * 5]
    token_lists = [
        [],
        *(rng.choices(tokens, k=rng.randrange(60)) for _ in range(50)),
        [],
    ]
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="expected", numFeatures=n_buckets
    )
    for batch in (token_lists, [[], []], [[""]]):
        hashed_df = hashing_tf.transform(
            make_df(spark, "tokens array<string>", zip(batch))
        )
        pairs = hashed_df.select(
            hashed_counts("tokens", n_buckets), "expected"
        ).collect()
        assert len(pairs) == len(batch) and all(
            actual == expected for actual, expected in pairs
        )


def test_scores_match_mllib_pipeline_without_calling_hashing_tf_transform(
    spark, monkeypatch
):
    rows = [
        (n, f"Soup {n % 3}, soup and pie{n % 5}", float(n % 3 > 0)) for n in range(40)
    ]
    examples = make_df(
        spark, "user_id bigint, review string, label double", [*rows, (40, None, 1)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            HashingTF, "transform", lambda *_: pytest.fail("hashed token by token")
        )
        model = train_classifier(examples, Settings(max_iterations=3))
        scores = collect_sorted_rows(
            score_reviews(model, examples, "review").select("user_id", "p_genuine")
        )
    expected_df = model.transform(examples.withColumnRenamed("review", MODEL_INPUT))
    assert scores == collect_sorted_rows(
        expected_df.select("user_id", vector_to_array("_probability")[1])
    )
