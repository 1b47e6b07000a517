"""Build the dashboard tables and the moderation queue from the store and a saved model."""

from __future__ import annotations

from functools import partial

from starsift.functions.ratings import HIGH_STARS, LOW_STARS
from starsift.jobs.extracts import publish_review_facts
from starsift.jobs.scoring import PREDICTION, update_predictions
from starsift.operators.classifier import load_model
from starsift.operators.restaurants import rename_to_dump_columns
from starsift.reports import ratings, verdicts
from starsift.scratch import materialize, short_lived_scratch
from starsift.session import run_concurrently
from starsift.sources.exports import publish
from starsift.sources.store import Store
from starsift.sources.tables import BUSINESS, INCOME, REVIEW, USER

MODERATION_QUEUE = "moderation_queue"


def deploy_model(
    store: Store,
    model_path: str,
    output_dir: str,
    period: str = "year",
    high_stars: int = HIGH_STARS,
    low_stars: int = LOW_STARS,
) -> int:
    """Deploy a saved model and return the number of newly scored reviews.

    Only reviews without a prediction from this model are scored, so a rerun scores none. The
    moderation queue and both deception dashboards in ``output_dir`` are then rebuilt from the
    stored predictions. Ratings of at least ``high_stars`` are positive, ratings of at most
    ``low_stars`` are negative, and trends are aggregated by ``period``.
    """
    reviews = store.read(REVIEW)
    n_scored = update_predictions(
        store, load_model(model_path), rename_to_dump_columns(reviews)
    )
    with short_lived_scratch():
        predictions = store.read(PREDICTION).select(
            "review_id", "p_genuine", "prediction"
        )
        review_ratings = reviews.select("review_id", "business_id", "r_stars", "r_date")
        scored = materialize(review_ratings.join(predictions, "review_id"), "scored")
        tables = {
            MODERATION_QUEUE: verdicts.most_suspicious_reviews(
                rename_to_dump_columns(scored)
            ),
            "deceptive_vs_genuine": verdicts.deceptive_vs_genuine(
                scored, high_stars, low_stars
            ),
            "genuine_ratings": verdicts.genuine_ratings(scored, period),
        }
        jobs = (
            partial(publish, tables[name], f"{output_dir}/{name}", replace=True)
            for name in tables
        )
        run_concurrently(store.spark, jobs)
    return n_scored


def publish_rating_dashboards(
    store: Store, output_dir: str, period: str = "year"
) -> None:
    """Write the two model-independent tables to ``output_dir``, overwriting previous versions."""
    reviews = store.read(REVIEW)
    restaurants = store.read(BUSINESS)
    successful_restaurants = ratings.successful_restaurant_ratings(
        rename_to_dump_columns(reviews), restaurants, period=period
    )
    publish(
        successful_restaurants, f"{output_dir}/successful_restaurants", replace=True
    )
    facts = ratings.review_facts(
        reviews, restaurants, store.read(INCOME), store.read(USER)
    )
    publish_review_facts(facts, f"{output_dir}/review_facts")
