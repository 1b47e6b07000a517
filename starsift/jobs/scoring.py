"""Apply a saved model to export scored reviews and keep predictions in sync with the feed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import clean_text
from starsift.operators.classifier import load_model, model_id, score_reviews
from starsift.operators.rows import last_per_key
from starsift.operators.sizing import broadcast_if_small
from starsift.scratch import materialize, short_lived_scratch
from starsift.sources.exports import read_csv, write_csv
from starsift.sources.feed import ARRIVAL_ORDER, read_records
from starsift.sources.store import Store, TableSpec
from starsift.sources.tables import REVIEW

# Each prediction stores its model id and a digest of the scored text, so predictions made stale by
# a new model or an edit can be detected without reading the old text.
PREDICTION = TableSpec(
    "prediction",
    "review_id string, model_id string, text_digest binary, p_genuine double, prediction double",
    key=("review_id",),
)


def export_scored_reviews(store: Store, model_path: str, export_path: str) -> DataFrame:
    """Export all stored reviews to CSV with cleaned text and a ``prediction``, sorted by key.

    Overwrites any previous export and returns a DataFrame that reads the new one.
    """
    # Sort before scoring: the sort samples its input, which would otherwise run the scoring twice.
    reviews = store.read(REVIEW).orderBy("review_id")
    scored = score_reviews(load_model(model_path), reviews, "review")
    export = scored.withColumn("review", clean_text("review")).drop("p_genuine")
    write_csv(export, export_path, replace=True)
    return read_csv(store.spark, export_path, export.schema)


def store_predictions(
    store: Store, model: PipelineModel, reviews: DataFrame
) -> DataFrame:
    """Score each review's ``text`` without shuffling it, then upsert and return the predictions."""
    provenance = {"model_id": F.lit(model_id(model)), "text_digest": _digest("text")}
    return store.table(PREDICTION).upsert(
        score_reviews(model, reviews, "text").withColumns(provenance)
    )


def update_predictions(store: Store, model: PipelineModel, reviews: DataFrame) -> int:
    """Score the ``reviews`` whose current text this model has not scored, and return the count.

    Reviews are matched by id and digest. No text is shuffled if all, none or few need scoring.
    """
    current = (
        store.table(PREDICTION).read().filter(F.col("model_id") == model_id(model))
    )
    if current.isEmpty():
        return store_predictions(store, model, reviews).count()
    version = F.struct("review_id", "text_digest").alias("version")
    texts = reviews.withColumn("text_digest", _digest("text")).select(
        "review_id", "text", version
    )
    with short_lived_scratch():
        missing = texts.select("version").join(
            current.select(version), "version", "left_anti"
        )
        missing = materialize(missing, "unscored")
        if missing.isEmpty():
            return 0
        unscored = texts.join(broadcast_if_small(missing), "version", "left_semi")
        return store_predictions(store, model, unscored).count()


def rescore_changes(
    store: Store, model_path: str, feed: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Score the feed's new and edited reviews, and rescore any scored by a different model.

    ``reviews`` holds the texts from before the feed, and is read only if the model has changed.
    Returns every stored prediction with its previous value and ``status``: new, changed, kept, or
    outdated (only the model changed). Raises ``ValueError`` if an outdated prediction has no text.
    """
    table = store.table(PREDICTION)
    model = load_model(model_path)
    is_outdated = F.col("model_id") != model_id(model)
    records = read_records(feed, "review").select("review_id", *ARRIVAL_ORDER, "text")
    stale = table.read().filter(is_outdated)
    if any_stale := not stale.isEmpty():
        original_texts = reviews.select("review_id", "text").join(
            stale, "review_id", "left_semi"
        )
        records = records.unionByName(original_texts, allowMissingColumns=True)
    latest = materialize(
        last_per_key(records, ["review_id"], ARRIVAL_ORDER), "latest-texts"
    )
    if any_stale and (orphan := stale.join(latest, "review_id", "left_anti").first()):
        raise ValueError(
            f"review {orphan.review_id} has another model's verdict, but no text"
        )
    status = (
        F.when(F.col("prediction").isNull(), "new")
        .when(~_matches_text_digest(), "changed")
        .when(is_outdated, "outdated")
    )
    changes = materialize(
        latest.join(table.lookup(latest), "review_id", "left")
        .select(
            "review_id",
            "text",
            status.alias("status"),
            F.col("prediction").alias("before"),
        )
        .dropna(subset="status"),
        "changed-texts",
    )
    store_predictions(store, model, changes)
    old_prediction = F.when(F.col("status").isNull(), F.col("prediction")).otherwise(
        F.col("before")
    )
    return (
        table.read()
        .join(changes, "review_id", "left")
        .select(
            "review_id",
            F.coalesce("status", F.lit("kept")).alias("status"),
            old_prediction.alias("old_prediction"),
            "prediction",
        )
    )


def attach_predictions(reviews: DataFrame, store: Store) -> DataFrame:
    """Left join the stored ``prediction`` to each distinct review; null if it was never scored."""
    predictions = store.read(PREDICTION).select("review_id", "prediction")
    return reviews.join(predictions, "review_id", "left")


def _matches_text_digest() -> Column:
    return _digest("text").eqNullSafe(F.col("text_digest"))


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256))
