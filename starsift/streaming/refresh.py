"""Continuous retraining on incoming labelled reviews, and scoring with the latest promoted model.

Two streaming queries share a store. The first upserts each batch of labelled pairs into the corpus,
trains a candidate once enough have arrived, and promotes it if it passes holdout validation. The
second scores each feed batch with the latest promoted version. A user's train/holdout assignment
never changes, so no version is evaluated on its own training examples.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.labels import is_deceptive
from starsift.jobs.training import score_holdout, train_model
from starsift.operators.classifier import Settings, load_model, save_model
from starsift.operators.evaluation import roc_auc
from starsift.operators.examples import mark_holdout, join_labels
from starsift.operators.rows import first_per_key
from starsift.scratch import materialize
from starsift.sources.corpus import read_labels, read_texts
from starsift.sources.store import KeyedTable, Store, TableSpec
from starsift.streaming.classification import SCORE_COLUMNS, score_feed
from starsift.streaming.runner import StreamRunner

# Holds the earliest example for each user, as in batch training.
CORPUS = TableSpec(
    "corpus",
    "user_id bigint, date date, content_line_id bigint, label_line_id bigint, prod_id bigint, "
    "review string, label double",
    key=("user_id",),
    sort_by=("user_id",),
)

# ``live_auc`` is the AUC, on the same holdout set, of the version that was live at the time.
MODEL_VERSIONS = TableSpec(
    "model_versions",
    "version bigint, n_examples bigint, n_holdout bigint, auc double, live_auc double, "
    "promoted boolean",
    key=("version",),
)

LIVE_SCORES = TableSpec(
    "live_scores", f"{SCORE_COLUMNS}, version bigint", key=("line_id",)
)

_EARLIEST_FIRST_ORDER = ("date", "content_line_id", "label_line_id")


@dataclass(frozen=True)
class RefreshPolicy:
    """The retraining trigger, training settings and promotion thresholds for candidate models.

    Training scans the whole corpus, so it runs only once the pair count has grown by the fraction
    ``min_growth`` since the last fit. This bounds total cost to a constant multiple of the latest
    fit. Candidates are regularised because early versions have few training examples.
    """

    settings: Settings = Settings(reg=0.1, max_iterations=30)
    min_auc: float = 0.6
    max_decline: float = 0.01
    min_growth: float = 0.1

    def is_due(self, n_pairs: int, n_pairs_at_last_fit: int) -> bool:
        """Return whether enough new pairs have arrived to retrain."""
        return n_pairs - n_pairs_at_last_fit >= max(
            self.min_growth * n_pairs_at_last_fit, 1
        )

    def accepts(self, auc: float | None, live_auc: float | None) -> bool:
        """Return whether ``auc`` meets ``min_auc`` and is at most ``max_decline`` below live AUC."""
        return auc is not None and auc >= max(
            self.min_auc, (live_auc or 0.0) - self.max_decline
        )


DEFAULT_POLICY = RefreshPolicy()


def start_refitting(
    runner: StreamRunner,
    content_lines: DataFrame,
    label_lines: DataFrame,
    policy: RefreshPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Upsert incoming pairs into the corpus and retrain when due, versioning models by batch id."""
    store = runner.store
    corpus = store.table(CORPUS)
    versions = store.table(MODEL_VERSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be fully consumed so that the join can commit its state.
        new_pairs = materialize(batch_df, "pairs")
        last_batch_id, n_pairs = _get_progress(corpus)
        if last_batch_id != batch_id and (n_new_pairs := new_pairs.count()):
            n_pairs += n_new_pairs
            combined_df = corpus.lookup(new_pairs).unionByName(new_pairs)
            earliest_df = first_per_key(combined_df, ["user_id"], _EARLIEST_FIRST_ORDER)
            corpus.upsert(earliest_df, progress=f"{batch_id}-{n_pairs}")
        if policy.is_due(n_pairs, _get_progress(versions)[1]):
            examples = corpus.read().select("user_id", "review", "label")
            version_df = _fit_and_validate_candidate(store, examples, batch_id, policy)
            versions.upsert(version_df, progress=f"{batch_id}-{n_pairs}")

    pairs = join_labels(read_texts(content_lines), read_labels(label_lines))
    return runner.each_batch(MODEL_VERSIONS.name, pairs, process_batch)


def start_live_scoring(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Score each micro-batch of the feed with the model version that is live at the time."""
    store = runner.store
    if get_live_version(store) is None:
        raise RuntimeError("no model version has passed the hold-out check yet")
    scores = store.table(LIVE_SCORES)
    load_model_cached = lru_cache(maxsize=1)(load_model)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if scores.progress() != str(batch_id):
            version = get_live_version(store)
            scored_df = score_feed(
                load_model_cached(model_path(store, version)), batch_df
            )
            scores.upsert(
                scored_df.withColumn("version", F.lit(version)), progress=str(batch_id)
            )

    return runner.each_batch(LIVE_SCORES.name, feed, score_batch)


def get_live_version(store: Store) -> int | None:
    """Return the latest promoted model version, if any."""
    promoted_df = store.table(MODEL_VERSIONS).read().filter("promoted")
    return promoted_df.agg(F.max("version")).first()[0]


def model_path(store: Store, version: int) -> str:
    """Return the storage path of a promoted model version."""
    return store.path(f"models/{version}")


def version_history(store: Store) -> DataFrame:
    """Return each version's validation results with its counts of scored and flagged reviews."""
    scores_df = store.table(LIVE_SCORES).read()
    usage_df = scores_df.groupBy("version").agg(
        F.count("*").alias("n_scored"),
        F.count_if(is_deceptive("prediction")).alias("n_flagged"),
    )
    history_df = store.read(MODEL_VERSIONS).join(usage_df, "version", "left")
    return history_df.fillna(0, ["n_scored", "n_flagged"])


def _get_progress(table: KeyedTable) -> tuple[int | None, int]:
    """Return a table's last committed batch id and the cumulative pair count at that batch."""
    batch_id, _, n_pairs = (table.progress() or "").partition("-")
    return int(batch_id) if batch_id else None, int(n_pairs or 0)


def _fit_and_validate_candidate(
    store: Store, examples: DataFrame, version: int, policy: RefreshPolicy
) -> DataFrame:
    """Train a candidate, save it if it passes validation, and return its ``MODEL_VERSIONS`` row."""
    candidate = train_model(examples, policy.settings)
    auc = roc_auc(score_holdout(candidate, examples))
    live_auc = None
    if (live_version := get_live_version(store)) is not None:
        live_auc = roc_auc(
            score_holdout(load_model(model_path(store, live_version)), examples)
        )
    promoted = policy.accepts(auc, live_auc)
    if promoted:
        save_model(store.spark, candidate, model_path(store, version))
    counts = mark_holdout(examples).agg(
        F.count("*").alias("n_examples"), F.count_if("is_test").alias("n_holdout")
    )
    results = {
        "version": version,
        "auc": auc,
        "live_auc": live_auc,
        "promoted": promoted,
    }
    return counts.withColumns({name: F.lit(value) for name, value in results.items()})
