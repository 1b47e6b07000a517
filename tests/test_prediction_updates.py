"""Tests for incremental updates of stored predictions, using synthetic reviews."""

import random

from starsift.jobs.scoring import PREDICTION, update_predictions
from starsift.operators.classifier import train_classifier
from tests.event_log import logged
from tests.support import make_df


def test_finds_unscored_reviews_without_shuffling_text(spark, store):
    training_df = make_df(
        spark, "user_id bigint, review string, label double", [(1, "", 1.0)]
    )
    model = train_classifier(training_df)
    rng = random.Random(2)
    texts = {str(n): rng.randbytes(500).hex(" ", 4) for n in range(300)} | {
        "silent": None
    }
    updated_texts = texts | {"0": "edited", "1": None, "new": ""}
    for snapshot, n_unscored in ((texts, 301), (texts, 0), (updated_texts, 3)):
        reviews = make_df(spark, "review_id string, text string", snapshot.items())
        with logged(spark) as run:
            assert update_predictions(store, model, reviews) == n_unscored
        assert run.bytes_shuffled() < 150_000
        assert store.read(PREDICTION).count() == len(snapshot)
