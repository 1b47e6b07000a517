"""Classifier evaluation metrics over ``label``, ``p_genuine`` and ``prediction`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import is_deceptive, is_genuine, deterministic_uniform
from starsift.operators.classifier import Settings, TrainingSet, apply_model
from starsift.operators.examples import SEED
from starsift.session import run_concurrently


def has_both_classes(examples: DataFrame) -> bool:
    """Return whether both deceptive and genuine examples are present."""
    return bool(examples.agg(F.min("label") < F.max("label")).first()[0])


def roc_auc(scored: DataFrame) -> float | None:
    """Return the exact ROC AUC, counting ties as half, or None if either class is missing."""
    if not has_both_classes(scored):
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="p_genuine", numBins=0
    ).evaluate(scored)


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, ``accuracy`` and ``auc`` of a scored holdout."""
    flagged = is_deceptive("prediction")
    return scored.agg(
        F.count("*").alias("n_test"),
        F.count_if(is_deceptive() & flagged).alias("caught"),
        F.count_if(is_deceptive() & ~flagged).alias("missed"),
        F.count_if(is_genuine() & flagged).alias("false_alarms"),
        F.count_if(is_genuine() & ~flagged).alias("cleared"),
    ).withColumns(
        {
            "accuracy": F.try_divide(F.col("caught") + F.col("cleared"), "n_test"),
            "auc": F.lit(roc_auc(scored)).cast("double"),
        }
    )


def sweep_cutoffs(scored: DataFrame) -> DataFrame:
    """Compute precision and recall of flagging ``p_genuine <= cutoff`` at 1%, 2%, ..., 99%."""
    p_genuine = F.col("p_genuine")
    rounded_pct = F.rint(p_genuine * 100).cast("int")
    min_cutoff = F.when(p_genuine <= rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct + 1
    )
    all_cutoffs = scored.sparkSession.range(1, 100, numPartitions=1).select(
        F.col("id").cast("int").alias("cutoff_pct")
    )
    histogram = (
        scored.select(min_cutoff.alias("cutoff_pct"), "label")
        .unionByName(all_cutoffs, allowMissingColumns=True)
        .groupBy("cutoff_pct")
        .agg(F.count("label").alias("n"), F.count_if(is_deceptive()).alias("deceptive"))
    )
    # The histogram has at most 101 rows, so these windows need no partitioning.
    running_window = Window.orderBy("cutoff_pct")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.select(
        "cutoff_pct",
        F.sum("n").over(running_window).alias("n_flagged"),
        F.sum("deceptive").over(running_window).alias("n_caught"),
        F.sum("deceptive").over(full_window).alias("n_deceptive"),
    )
    return cumulative.filter(F.col("cutoff_pct").between(1, 99)).withColumns(
        {
            "precision": F.try_divide("n_caught", "n_flagged"),
            "recall": F.try_divide("n_caught", "n_deceptive"),
        }
    )


def calibration_bands(scored: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute predicted and observed deception rates per equal-width ``band`` of ``p_genuine``.

    Empty bands are included. A positive ``gap`` means the model overpredicts deception in the band.
    """
    band = F.least(F.floor(F.col("p_genuine") * n_bands), F.lit(n_bands - 1))
    all_bands = scored.sparkSession.range(0, n_bands, numPartitions=1).toDF("band")
    return (
        scored.select(band.alias("band"), "label", "p_genuine")
        .unionByName(all_bands, allowMissingColumns=True)
        .groupBy(F.col("band").cast("int").alias("band"))
        .agg(
            F.count("label").alias("n_test"),
            F.count_if(is_deceptive()).alias("n_deceptive"),
            F.avg(1 - F.col("p_genuine")).alias("predicted_share"),
        )
        .withColumn("observed_share", F.try_divide("n_deceptive", "n_test"))
        .withColumn("gap", F.col("predicted_share") - F.col("observed_share"))
    )


def cross_validate(
    hashed: DataFrame, grid: Sequence[Settings], n_folds: int = 3, seed: int = SEED
) -> dict[Settings, float | None]:
    """Return the mean ROC AUC of each ``grid`` entry over the same folds of hashed examples.

    IDF weights are refitted for every fold. A fold is skipped unless its train and test splits
    each contain both classes. If all folds are skipped, the mean is None.
    """
    spark = hashed.sparkSession
    fold_id = F.floor(deterministic_uniform("user_id", seed) * n_folds)

    def prepare_fold(fold: int) -> tuple[TrainingSet, DataFrame] | None:
        train = hashed.filter(fold_id != fold)
        test = hashed.filter(fold_id == fold)
        is_valid = has_both_classes(train) and has_both_classes(test)
        return (TrainingSet(train), test) if is_valid else None

    def evaluate_fold(
        settings: Settings, train: TrainingSet, test: DataFrame
    ) -> float | None:
        return roc_auc(apply_model(train.fit(settings), test))

    prepared = run_concurrently(
        spark, (partial(prepare_fold, fold) for fold in range(n_folds))
    )
    splits = [split for split in prepared if split]
    if not splits:
        return dict.fromkeys(grid)
    trials = (
        partial(evaluate_fold, settings, *split)
        for settings in grid
        for split in splits
    )
    fold_aucs = batched(run_concurrently(spark, trials), len(splits))
    return dict(zip(grid, map(fmean, fold_aucs), strict=True))
