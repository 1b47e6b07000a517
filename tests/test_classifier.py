"""Tests for the classifier and its downstream plans, using brute-force results and holdout data."""

import random
import subprocess
import sys
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from starsift.functions.text import tokenize
from starsift.jobs import dashboards, scoring, training
from starsift.operators.classifier import (
    Settings,
    load_model,
    model_id,
    save_model,
    score_reviews,
    train_classifier,
)
from starsift.operators.evaluation import (
    calibration_bands,
    evaluate_holdout,
    roc_auc,
    sweep_cutoffs,
)
from starsift.operators.examples import labelled_examples, mark_holdout
from starsift.operators.reviews import deduplicate_reviews
from starsift.plans import classifier as plans
from starsift.plans import classifier_sql, streams
from starsift.plans.dataset import Dataset
from starsift.plans.features import hashed_term_counts
from starsift.reports.moderation import explain_flags
from starsift.reports.tokens import fit_token_odds_ratios
from starsift.sources.corpus import read_labels, read_texts
from starsift.sources.feed import read_records
from starsift.sources.tables import REVIEW
from starsift.streaming.classification import score_feed
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_feed_df,
    make_df,
    make_lines_df,
    collect_sorted_rows,
    sample_dir,
)

TRAINING_SCHEMA = "user_id bigint, review string, label double"
SCORES_SCHEMA = "label double, p_genuine double, prediction double"
FAST_SETTINGS = Settings(max_iterations=5)


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="module")
def model(data):
    return training.train_model(data.stored_examples)


@pytest.fixture(scope="module")
def model_path(spark, model, tmp_path_factory):
    save_model(spark, model, path := str(tmp_path_factory.mktemp("model")))
    return path


@pytest.fixture(scope="module")
def text_scores(data, model, tmp_path_factory):
    """Score every distinct text and return a DuckDB table expression that reads the scores."""
    texts = data["reviews"].select("text")
    texts = texts.union(
        read_records(data["feed_lines"], "review").select("text")
    ).distinct()
    path = tmp_path_factory.mktemp("verdicts") / "scores"
    score_reviews(model, texts.toDF("scored_text"), "scored_text").write.parquet(
        str(path)
    )
    return f"read_parquet('{path}/*.parquet')"


def coefficients(model):
    return [model.stages[-1].intercept, *model.stages[-1].coefficients.toArray()]


def test_joining_on_product_assigns_correct_label(spark):
    texts = read_texts(make_lines_df(spark, ["7 1 2014-1-1 fine", "7 2 2014-1-1 wow"]))
    labels = read_labels(
        make_lines_df(spark, ["7 2 5 -1 2014-01-01", "7 1 3 1 2014-01-01"])
    )
    day = date(2014, 1, 1)
    assert collect_sorted_rows(labelled_examples(texts, labels)) == [
        (7, day, 2, 5.0, "fine", 0.0)
    ]
    assert collect_sorted_rows(labelled_examples(texts, labels, True)) == [
        (7, day, 1, 3.0, "fine", 1.0)
    ]


def test_hashed_term_counts_match_token_counts_per_bucket(spark, data):
    tokens = dict(
        deduplicate_reviews(data["reviews"])
        .select("review_id", tokenize("text"))
        .collect()
    )
    hashing_tf = HashingTF(numFeatures=65_536)
    bucket_by_token = {
        token: hashing_tf.indexOf(token) for token in set().union(*tokens.values())
    }
    rows = hashed_term_counts(spark, data.data_dir).collect()
    assert len(rows) == len(tokens)
    for review_id, n_tokens, buckets, counts in rows:
        assert n_tokens == len(tokens[review_id])
        expected = sorted(Counter(map(bucket_by_token.get, tokens[review_id])).items())
        assert list(zip(buckets, counts, strict=True)) == expected


def test_scores_match_manual_tf_idf_logistic_regression(spark, data, model):
    examples = (
        mark_holdout(data.stored_examples)
        .withColumn("tokens", tokenize("review"))
        .collect()
    )
    vocabulary = {token for example in examples for token in example.tokens}
    bucket_by_token = {token: model.stages[1].indexOf(token) for token in vocabulary}
    train_buckets = [
        set(map(bucket_by_token.get, example.tokens))
        for example in examples
        if not example.is_test
    ]
    doc_freq = Counter(index for indices in train_buckets for index in indices)
    idf = {
        i: np.log((len(train_buckets) + 1) / (n + 1))
        for i, n in doc_freq.items()
        if n >= 5
    }
    intercept, *weights = coefficients(model)
    expected = []
    for example in examples:
        indices = map(bucket_by_token.get, example.tokens)
        margin = intercept + sum(weights[i] * idf.get(i, 0) for i in indices)
        p_genuine = float(1 / (1 + np.exp(-margin)))
        prediction = float(p_genuine > 0.5)
        expected.append(
            (example.user_id, example.label, example.is_test, p_genuine, prediction)
        )
    assert_same_rows(
        plans.train_deception_model(spark, data.data_dir).collect(), expected
    )


def test_model_is_independent_of_holdout_and_row_order(data):
    is_holdout = F.col("is_test")
    modified_examples = mark_holdout(data.stored_examples).withColumns(
        {
            "label": F.when(is_holdout, 1 - F.col("label")).otherwise(F.col("label")),
            "review": F.when(is_holdout, "amazing").otherwise(F.col("review")),
        }
    )
    baseline_model = training.train_model(data.stored_examples, FAST_SETTINGS)
    shuffled_model = training.train_model(
        modified_examples.repartition(5), FAST_SETTINGS
    )
    assert coefficients(shuffled_model) == coefficients(baseline_model)


def test_model_is_independent_of_core_count():
    script = """
import sys
from starsift.operators.classifier import Settings, model_id, train_classifier
from starsift.session import build_session
from tests.conftest import TEST_SETTINGS

spark = build_session("cores", TEST_SETTINGS | {"spark.master": sys.argv[1]})
examples = spark.range(60_000).selectExpr(
    "id AS user_id", "concat_ws(' ', id % 97, id % 1009) AS review", "double(hash(id) > 0) AS label"
)
print(model_id(train_classifier(examples, Settings(max_iterations=8))))
"""
    commands = ([sys.executable, "-c", script, f"local[{cores}]"] for cores in (1, 3))
    root = Path(__file__).parents[1]
    processes = [
        subprocess.Popen(command, cwd=root, stdout=subprocess.PIPE)
        for command in commands
    ]
    single_core_id, multi_core_id = (process.communicate()[0] for process in processes)
    assert single_core_id == multi_core_id and single_core_id.strip()


def test_deceptive_class_weight_defaults_to_four(spark):
    examples = make_df(
        spark, TRAINING_SCHEMA, [(n, "same", float(n >= 10)) for n in range(70)]
    )
    scored = score_reviews(train_classifier(examples), examples, "review")
    assert scored.first().p_genuine == pytest.approx(60 / (60 + 4 * 10))


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], 1.0), ([1.0, 1.0], 1.0), ([0.0], 0.0)]
)
def test_empty_or_single_class_corpus_trains_constant_model(spark, labels, verdict):
    examples = make_df(
        spark, TRAINING_SCHEMA, [(n, "a", label) for n, label in enumerate(labels)]
    )
    texts = make_df(spark, "text string", [(None,), ("a",)])
    scored = score_reviews(train_classifier(examples), texts, "text")
    assert collect_sorted_rows(scored) == [
        (None, verdict, verdict),
        ("a", verdict, verdict),
    ]


def test_scores_depend_only_on_cleaned_text_and_match_after_reload(
    spark, model, tmp_path
):
    texts = make_df(
        spark, "text string", [(None,), ("",), ("BEST ever!!!",), ("best  ever",)]
    )
    for _ in range(2):
        save_model(spark, model, str(tmp_path))
    null, empty, uppercase, lowercase = collect_sorted_rows(
        score_reviews(load_model(str(tmp_path)), texts, "text")
    )
    assert null[1:] == empty[1:] != uppercase[1:] == lowercase[1:]
    assert collect_sorted_rows(
        score_reviews(model, texts.filter("text = 'best  ever'"), "text")
    ) == [lowercase]


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(9)
    probabilities = [0.0, 1.0, 0.5, 0.07, 0.29, 0.57, 0.5700000000000001, 0.99, 1e-300]
    probabilities += [rng.random() for _ in range(40)]
    return [
        (float(rng.random() < 0.3 + p / 2), p, float(p > 0.5))
        for p in probabilities * 4
    ]


def test_metrics_match_brute_force(spark, scores):
    confusion = Counter((label, prediction) for label, _, prediction in scores)
    deceptive, genuine = (
        [p for label, p, _ in scores if label == class_label] for class_label in (0, 1)
    )
    auc = float(np.mean([(g > d) + (g == d) / 2 for g in genuine for d in deceptive]))
    accuracy = (confusion[0, 0] + confusion[1, 1]) / len(scores)
    expected = (
        len(scores),
        confusion[0, 0],
        confusion[0, 1],
        confusion[1, 0],
        confusion[1, 1],
        accuracy,
        auc,
    )
    assert_same_rows(
        evaluate_holdout(make_df(spark, SCORES_SCHEMA, scores)).collect(), [expected]
    )


def test_threshold_sweep_matches_brute_force(spark, scores):
    n_deceptive = sum(label == 0 for label, _, _ in scores)
    expected = []
    for cutoff in range(1, 100):
        flagged = [label for label, p, _ in scores if p <= cutoff / 100]
        n_flagged = len(flagged)
        n_caught = flagged.count(0)
        expected.append(
            (
                cutoff,
                n_flagged,
                n_caught,
                n_deceptive,
                n_caught / n_flagged,
                n_caught / n_deceptive,
            )
        )
    assert_same_rows(
        sweep_cutoffs(make_df(spark, SCORES_SCHEMA, scores)).collect(), expected
    )


def test_calibration_matches_brute_force(spark, scores):
    scores, expected = [row for row in scores if not 0.3 <= row[1] < 0.4], []
    for band in range(10):
        band_rows = [
            (1 - p, 1 - label) for label, p, _ in scores if min(int(10 * p), 9) == band
        ]
        predicted, observed = (
            np.mean(band_rows, axis=0).tolist() if band_rows else (None, None)
        )
        gap = predicted - observed if band_rows else None
        expected.append(
            (
                band,
                len(band_rows),
                sum(deceptive for _, deceptive in band_rows),
                predicted,
                observed,
                gap,
            )
        )
    assert_same_rows(
        calibration_bands(make_df(spark, SCORES_SCHEMA, scores)).collect(), expected
    )


def test_calibration_totals_match_holdout_metrics(spark, odd_dir, model_path):
    bands = plans.score_calibration(spark, odd_dir, model_path).collect()
    metrics = plans.holdout_metrics(spark, odd_dir, model_path).first()
    assert [band.n_examples for band in bands] == [metrics.n_examples] * 10
    assert sum(band.n_test for band in bands) == metrics.n_test
    assert sum(band.n_deceptive for band in bands) == metrics.caught + metrics.missed


def test_undefined_metrics_are_null_for_empty_or_single_class_holdout(spark):
    empty_df = make_df(spark, SCORES_SCHEMA, [])
    assert collect_sorted_rows(evaluate_holdout(empty_df)) == [
        (0, 0, 0, 0, 0, None, None)
    ]
    assert collect_sorted_rows(sweep_cutoffs(empty_df)) == [
        (n, 0, 0, 0, None, None) for n in range(1, 100)
    ]
    assert roc_auc(make_df(spark, SCORES_SCHEMA, [(1.0, 0.9, 1.0)])) is None


@pytest.fixture(scope="module")
def sample(spark):
    """Return the paths of the largest sample dataset and the default model trained on it."""
    return sample_dir("sf0.1"), Dataset(spark, sample_dir("sf0.1")).saved_model


def test_model_detects_deception_in_holdout(spark, sample):
    metrics = plans.holdout_metrics(spark, *sample).first()
    assert metrics.n_examples >= 5000
    assert (
        abs(metrics.n_test - metrics.n_examples / 10) <= 1.5 * metrics.n_examples**0.5
    )
    assert metrics.auc > 0.65
    default_cutoff_row = (
        plans.threshold_sweep(spark, *sample).filter("cutoff_pct = 50").first()
    )
    assert default_cutoff_row.n_caught == metrics.caught
    assert default_cutoff_row.n_flagged == metrics.caught + metrics.false_alarms


def test_flag_rate_for_unlabelled_reviews_is_plausible(spark, sample):
    scored = plans.score_reviews_export(spark, *sample)
    assert 0.05 <= scored.agg(F.avg(1 - F.col("prediction"))).first()[0] <= 0.4


def test_cross_validation_selects_best_hyperparameters(spark):
    rows = plans.tune_deception_model(spark, sample_dir("sf0.1")).collect()
    assert [(row.reg, row.deceptive_weight) for row in rows] == [
        (0, 1),
        (0, 4),
        (0.1, 1),
        (0.1, 4),
    ]
    (best,) = (row for row in rows if row.is_best)
    assert best.mean_auc == max(row.mean_auc for row in rows) > 0.8


def test_tuning_without_usable_folds_saves_simplest_model(spark, tmp_path):
    examples = make_df(
        spark, TRAINING_SCHEMA, [(1, "a", 0.0), (2, "b", 1.0), (3, "c", 1.0)]
    )
    report = training.tune_and_save(examples, str(tmp_path))
    assert collect_sorted_rows(report.filter("is_best OR mean_auc IS NOT NULL")) == [
        (0.0, 1, 3, None, True)
    ]
    scored = score_reviews(load_model(str(tmp_path)), examples, "review")
    assert scored.first().p_genuine == pytest.approx(2 / 3)


def test_token_odds_ratios_match_newtons_method(spark):
    data_dir = sample_dir("sf0.01")
    examples = (
        Dataset(spark, data_dir).examples.select(tokenize("review"), "label").collect()
    )
    token_sets = [set(row[0]) for row in examples]
    labels = np.array([row[1] for row in examples])
    doc_freq = Counter(token for tokens in token_sets for token in tokens)
    vocabulary = [token for token, n in doc_freq.items() if n >= 5]
    x = np.array(
        [[*(token in tokens for token in vocabulary), 1] for tokens in token_sets],
        dtype=float,
    )
    ridge = np.diag([0.01] * len(vocabulary) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(x) + ridge
        weights -= np.linalg.solve(
            hessian, x.T @ (p - labels) / len(x) + ridge @ weights
        )
    fitted = plans.fit_token_weights(spark, data_dir).collect()
    assert {row.token: row.doc_freq for row in fitted} == {
        t: doc_freq[t] for t in vocabulary
    }
    expected = dict(zip(vocabulary, np.exp(weights[:-1]), strict=True))
    assert {row.token: row.odds_ratio for row in fitted} == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize(
    "labels", [[1.0] * 6, [0.0, 1.0]], ids=["one class", "no common token"]
)
def test_token_odds_ratios_require_both_classes_and_a_frequent_token(spark, labels):
    examples = make_df(
        spark, TRAINING_SCHEMA, [(n, "a", label) for n, label in enumerate(labels)]
    )
    assert fit_token_odds_ratios(examples).isEmpty()


def test_token_odds_ratios_raise_on_non_convergence(spark):
    rows = [(n, f"a{n % 2} b{n % 3}", float(n % 5 > n % 3)) for n in range(60)]
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_token_odds_ratios(make_df(spark, TRAINING_SCHEMA, rows), max_steps=1)


@pytest.mark.parametrize(
    "plan",
    [
        plans.score_reviews_export,
        plans.attach_predictions,
        plans.rescore_changed_reviews,
        plans.deceptive_high_vs_genuine_low,
        plans.genuine_rating_patterns,
        plans.deceptive_share_by_income,
        plans.moderation_queue,
        plans.genuine_term_counts,
        plans.reviewer_risk_profiles,
    ],
    ids=lambda plan: plan.__name__,
)
def test_plans_match_sql_with_precomputed_scores(
    spark, odd_dir, model_path, text_scores, plan
):
    sql = getattr(classifier_sql, f"{plan.__name__.upper()}_FROM_SCORES")
    sql_with_scores = f"WITH text_scores AS (FROM {text_scores}) {sql}"
    assert (
        assert_matches_sql(plan(spark, odd_dir, model_path), sql_with_scores, odd_dir)
        > 0
    )


def test_token_contribution_matches_leave_one_out_log_odds_change(
    spark, data, model, model_path
):
    tokens = dict(
        deduplicate_reviews(data["reviews"])
        .select("review_id", tokenize("text"))
        .collect()
    )
    variants = [
        (
            review_id,
            excluded,
            " ".join(token for token in review_tokens if token != excluded),
        )
        for review_id, review_tokens in tokens.items()
        for excluded in {None, *review_tokens}
    ]
    variants = make_df(spark, "review_id string, token string, text string", variants)
    scored = (
        score_reviews(model, variants, "text", log_odds=True).drop("text").collect()
    )
    log_odds = {row[:2]: row.log_odds for row in scored}
    explanations = plans.explain_flagged_reviews(
        spark, data.data_dir, model_path
    ).collect()
    flagged_ids = {
        row.review_id for row in scored if row.token is None and row.prediction == 0
    }
    assert {row.review_id for row in explanations} == flagged_ids != set()
    for review_id in flagged_ids:
        contributions = {
            token: log_odds[review_id, None] - log_odds[review_id, token]
            for token in tokens[review_id]
        }
        top_contributions = sorted(
            (value for value in contributions.values() if value > 1e-9), reverse=True
        )[:5]
        rows = sorted(row for row in explanations if row.review_id == review_id)
        assert [row.push for row in rows] == pytest.approx(top_contributions or [None])
        for row in rows:
            assert row.p_genuine == pytest.approx(
                np.exp(-np.logaddexp(0, row.log_odds))
            )
            assert row.push == pytest.approx(contributions.get(row.token))
            assert row.n == (tokens[review_id].count(row.token) or None)


def test_flag_without_contributing_tokens_returns_one_row_with_finite_log_odds(spark):
    always_deceptive = train_classifier(make_df(spark, TRAINING_SCHEMA, [(1, "", 0.0)]))
    reviews = make_df(
        spark, "review_id string, business_id string, text string", [("r", None, None)]
    )
    assert collect_sorted_rows(explain_flags(always_deceptive, reviews)) == [
        ("r", 1, None, 0.0, 750.0, None, None, None)
    ]


def test_model_rollout_replaces_predictions_and_moderation_queue(spark, data):
    rows = plans.roll_out_model(spark, data.data_dir).collect()
    ((old_id, new_id),) = {(row.old_model_id, row.model_id) for row in rows}
    assert old_id != new_id and len(rows) == data.stored_reviews.count()
    ranks = Counter()
    for row in sorted(rows, key=lambda row: (row.p_genuine, row.review_id)):
        ranks[row.business_id] += 1
        assert row.queue_rank == (
            ranks[row.business_id] if ranks[row.business_id] <= 5 else None
        )
        assert row.prediction == float(row.p_genuine > 0.5)


def test_model_rollout_skips_reviews_already_scored_by_same_model(
    spark, data, model, store, tmp_path
):
    n_reviews = store.table(REVIEW).upsert(data.kept_reviews).count()
    path, n_scored = store.path("model"), []
    for deployed_model in (
        model,
        model,
        train_classifier(data.stored_examples, FAST_SETTINGS),
    ):
        save_model(spark, deployed_model, path)
        n_scored.append(
            dashboards.deploy_model(store, path, str(tmp_path / "dashboards"))
        )
        assert store.read(scoring.PREDICTION).first().model_id == model_id(
            deployed_model
        )
    assert n_scored == [n_reviews, 0, n_reviews]


def test_streaming_scores_match_batch_scores(spark, data, model, model_path):
    streamed = streams.stream_score_reviews(spark, data.data_dir, model_path)
    assert collect_sorted_rows(streamed) == collect_sorted_rows(
        score_feed(model, data["feed_lines"])
    )


def test_reviews_are_rescored_only_when_text_or_model_changes(spark, store):
    """`always_deceptive` flags everything, so a prediction that stays genuine was not recomputed."""
    always_genuine, always_deceptive = (
        train_classifier(make_df(spark, TRAINING_SCHEMA, [(1, "", x)]))
        for x in (1.0, 0.0)
    )
    texts = [
        ("same", "a"),
        ("edited", "a"),
        ("silent", "a"),
        ("null", None),
        ("emptied", None),
    ]
    reviews = make_df(spark, "review_id string, text string", texts)
    predictions = scoring.store_predictions(store, always_deceptive, reviews)
    store.table(scoring.PREDICTION).upsert(
        predictions.withColumn("prediction", F.lit(1.0))
    )
    save_model(spark, always_deceptive, store.path("model"))
    edits = [
        ("same", "b"),
        ("same", "a"),
        ("edited", "A"),
        ("null", 5),
        ("emptied", ""),
        ("n", ""),
    ]
    lines = [{"review_id": review_id, "text": text} for review_id, text in edits]
    feed = make_feed_df(
        spark, [(n, "2018-07-01", "review", line) for n, line in enumerate(lines)]
    )
    assert collect_sorted_rows(
        scoring.rescore_changes(store, store.path("model"), feed, reviews)
    ) == [
        ("edited", "changed", 1.0, 0.0),
        ("emptied", "changed", 1.0, 0.0),
        ("n", "new", None, 0.0),
        ("null", "kept", 1.0, 1.0),
        ("same", "kept", 1.0, 1.0),
        ("silent", "kept", 1.0, 1.0),
    ]
    with_predictions = scoring.attach_predictions(reviews.repartition(3), store)
    assert collect_sorted_rows(
        with_predictions.filter("prediction = 0").select("review_id")
    ) == [
        ("edited",),
        ("emptied",),
    ]

    save_model(spark, always_genuine, store.path("model"))
    with pytest.raises(ValueError, match="review silent has another model's verdict"):
        scoring.rescore_changes(store, store.path("model"), feed, reviews.limit(0))
    rescored = scoring.rescore_changes(store, store.path("model"), feed, reviews)
    assert (
        collect_sorted_rows(rescored.select("status", "prediction"))
        == [("outdated", 1.0)] * 6
    )
