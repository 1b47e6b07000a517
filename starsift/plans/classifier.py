"""Plans that train, evaluate and apply the deception classifier.

Plans that apply a model load it from ``model_path``. If no path is given, they train the default
model on the raw corpus. Training is deterministic, so all plans then use the same model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import dashboards, scoring, training
from starsift.operators.classifier import (
    load_model,
    save_model,
    score_reviews,
    train_classifier,
)
from starsift.operators.evaluation import (
    calibration_bands,
    evaluate_holdout,
    sweep_cutoffs,
)
from starsift.operators.examples import mark_holdout
from starsift.operators.restaurants import (
    rename_to_dump_columns,
    select_restaurant_reviews,
)
from starsift.operators.reviews import select_business_texts, deduplicate_reviews
from starsift.operators.sizing import repartition_if_small
from starsift.plans.dataset import Dataset, create_scratch_store
from starsift.reports import moderation, tokens, verdicts, words
from starsift.scratch import materialize, scratch_path
from starsift.session import run_concurrently
from starsift.sources.tables import REVIEW


def train_deception_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, and score every example with the reloaded model."""
    examples = Dataset(spark, data_dir).stored_examples
    model_path = scratch_path(spark, "model")
    training.train_and_save(examples, model_path)
    scored = score_reviews(load_model(model_path), mark_holdout(examples), "review")
    return scored.select("user_id", "label", "is_test", "p_genuine", "prediction")


def holdout_metrics(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, accuracy and ROC AUC on the holdout set."""
    dataset = Dataset(spark, data_dir, model_path)
    return evaluate_holdout(_scored_holdout(dataset)).select(_n_examples(dataset), "*")


def threshold_sweep(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute holdout precision and recall at each threshold, to help choose one for flagging."""
    return sweep_cutoffs(_scored_holdout(Dataset(spark, data_dir, model_path)))


def score_calibration(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare the holdout set's predicted and observed deceptive share in ten probability bins."""
    dataset = Dataset(spark, data_dir, model_path)
    bands = calibration_bands(_scored_holdout(dataset))
    return bands.select("band", _n_examples(dataset), *bands.columns[1:])


def tune_deception_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate regularisation and class weight, then refit and save the best model."""
    examples = Dataset(spark, data_dir).stored_examples
    return training.tune_and_save(examples, scratch_path(spark, "model"))


def fit_token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable model of each token's effect on the odds that a review is genuine."""
    return tokens.fit_token_odds_ratios(Dataset(spark, data_dir).stored_examples)


def score_reviews_export(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every stored review with the saved model, export to CSV and read the export back."""
    dataset = Dataset(spark, data_dir, model_path)
    store = create_scratch_store(spark)
    store.table(REVIEW).upsert(dataset.kept_reviews)
    return scoring.export_scored_reviews(
        store, dataset.saved_model, scratch_path(spark, "scored")
    )


def attach_predictions(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Join every stored review, with its original text, to its stored prediction by review ID."""
    dataset = Dataset(spark, data_dir, model_path)
    store = create_scratch_store(spark)
    store.table(REVIEW).upsert(dataset.kept_reviews)
    scoring.store_predictions(
        store, dataset.model, rename_to_dump_columns(store.read(REVIEW))
    )
    return scoring.attach_predictions(store.read(REVIEW), store)


def rescore_changed_reviews(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rescore only the feed's new and edited reviews, and return the stored predictions."""
    dataset = Dataset(spark, data_dir, model_path)
    store = create_scratch_store(spark)
    scoring.store_predictions(
        store, dataset.model, repartition_if_small(dataset["reviews"])
    )
    return scoring.rescore_changes(
        store, dataset.saved_model, dataset["feed_lines"], dataset["reviews"]
    )


def roll_out_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Replace the default model with a tuned one and compare each stored review's predictions."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    review_table = store.table(REVIEW)
    examples = dataset.stored_examples

    def train_and_save_tuned_model() -> str:
        tuned_model = train_classifier(examples, training.TUNED_SETTINGS)
        save_model(spark, tuned_model, path := store.path("model"))
        return path

    # Training uses only one core per partition, which leaves cores free for the other jobs.
    reviews, old_model, new_model_path = run_concurrently(
        spark,
        [
            lambda: review_table.upsert(dataset.kept_reviews),
            lambda: dataset.model,
            lambda: model_path or train_and_save_tuned_model(),
        ],
    )
    old_predictions = scoring.store_predictions(
        store, old_model, rename_to_dump_columns(reviews)
    )
    # The second run simulates a restart and has nothing left to score.
    for _ in range(2):
        dashboards.deploy_model(store, new_model_path, store.path("dashboards"))
    old_predictions = old_predictions.selectExpr(
        "review_id", "model_id AS old_model_id", "prediction AS old_prediction"
    )
    queue = spark.read.parquet(store.path(f"dashboards/{dashboards.MODERATION_QUEUE}"))
    prediction_columns = [
        "old_model_id",
        "model_id",
        "old_prediction",
        "p_genuine",
        "prediction",
    ]
    return (
        reviews.join(old_predictions, "review_id")
        .join(store.read(scoring.PREDICTION), "review_id")
        .join(queue.selectExpr("review_id", "rank AS queue_rank"), "review_id", "left")
        .select("review_id", "business_id", *prediction_columns, "queue_rank")
    )


def deceptive_high_vs_genuine_low(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each restaurant's high-star deceptive reviews and low-star genuine reviews."""
    dataset = Dataset(spark, data_dir, model_path)
    return verdicts.deceptive_vs_genuine(_scored_restaurant_reviews(dataset))


def genuine_rating_patterns(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute each restaurant's yearly average rating with and without flagged reviews."""
    dataset = Dataset(spark, data_dir, model_path)
    return verdicts.genuine_ratings(_scored_restaurant_reviews(dataset))


def deceptive_share_by_income(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the share of flagged reviews by state and income band."""
    dataset = Dataset(spark, data_dir, model_path)
    return verdicts.flagged_share_by_income(
        _scored_restaurant_reviews(dataset), dataset.income
    )


def moderation_queue(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the five most suspicious reviews per business for manual moderation."""
    dataset = Dataset(spark, data_dir, model_path)
    scored = score_reviews(
        dataset.model, repartition_if_small(dataset["reviews"]), "text"
    )
    scores = scored.select("review_id", "business_id", "stars", "p_genuine")
    return verdicts.most_suspicious_reviews(
        materialize(deduplicate_reviews(scores, "business_id"), "scores")
    )


def explain_flagged_reviews(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the five tokens that contribute most to each flagged review's deceptive prediction."""
    dataset = Dataset(spark, data_dir, model_path)
    return moderation.explain_flags(
        dataset.model, repartition_if_small(dataset["reviews"])
    )


def reviewer_risk_profiles(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Profile accounts by flagged reviews, review rate, age, extreme ratings and rating deviation."""
    dataset = Dataset(spark, data_dir, model_path)
    scored = score_reviews(
        dataset.model, repartition_if_small(dataset["reviews"]), "text"
    )
    scored = materialize(
        deduplicate_reviews(scored.drop("text", "p_genuine"), "user_id"), "scores"
    )
    return moderation.build_risk_profiles(scored, dataset["reviewers"])


def genuine_term_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count terms per business with and without flagged reviews, for genuine-only word clouds."""
    dataset = Dataset(spark, data_dir, model_path)
    scored = score_reviews(
        dataset.model, select_business_texts(dataset["reviews"]), "text"
    )
    return words.genuine_terms(scored, dataset.lexicon())


def _scored_holdout(dataset: Dataset) -> DataFrame:
    return training.score_holdout(dataset.model, dataset.stored_examples)


def _n_examples(dataset: Dataset) -> Column:
    return dataset.stored_examples.agg(F.count("*")).scalar().alias("n_examples")


def _scored_restaurant_reviews(dataset: Dataset) -> DataFrame:
    """Score the restaurant reviews, dropping the text column before deduplicating."""
    reviews = select_restaurant_reviews(
        repartition_if_small(dataset["reviews"]), dataset.restaurant_zip_codes
    )
    return deduplicate_reviews(
        score_reviews(dataset.model, reviews, "review").drop("review")
    )
