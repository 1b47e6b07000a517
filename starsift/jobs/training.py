"""Train and tune the deception classifier, and save it for the scoring jobs."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators import classifier
from starsift.operators.classifier import DEFAULT_SETTINGS, Settings
from starsift.operators.evaluation import cross_validate
from starsift.operators.examples import mark_holdout
from starsift.scratch import cached, materialize

# Ordered simplest first, because ties go to the earliest settings in the grid.
DEFAULT_GRID = tuple(Settings(reg, weight) for reg in (0.0, 0.1) for weight in (1, 4))

# The settings that usually outperform the unregularised default in cross-validation.
TUNED_SETTINGS = Settings(reg=0.1)


def train_model(
    examples: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> PipelineModel:
    """Fit on all examples outside the holdout set. ``examples`` should be materialized."""
    return classifier.train_classifier(
        mark_holdout(examples).filter(~F.col("is_test")), settings
    )


def score_holdout(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the ``label`` and scores for the holdout set that :func:`train_model` excludes."""
    scored = classifier.score_reviews(
        model, mark_holdout(examples).filter("is_test"), "review"
    )
    return materialize(scored.select("label", "p_genuine", "prediction"), "holdout")


def train_and_save(
    examples: DataFrame, model_path: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Fit a model with :func:`train_model` and save it, overwriting any existing model."""
    classifier.save_model(
        examples.sparkSession, train_model(examples, settings), model_path
    )


def tune_and_save(
    examples: DataFrame, model_path: str, grid: Sequence[Settings] = DEFAULT_GRID
) -> DataFrame:
    """Cross-validate ``grid``, save the best model refit on all examples, and return a report."""
    spark = examples.sparkSession
    n_partitions, *other_counts = {settings.n_partitions for settings in grid}
    if other_counts:
        raise ValueError(
            "the settings of one grid share their examples, and so their partitions"
        )
    with cached(classifier.hashed_examples(examples, n_partitions)) as hashed:
        n_examples = hashed.count()
        mean_aucs = cross_validate(hashed, grid)
        best = max(grid, key=lambda settings: mean_aucs[settings] or 0.0)
        model = classifier.assemble_pipeline_model(
            classifier.TrainingSet(hashed).fit(best)
        )
    classifier.save_model(spark, model, model_path)
    report = {
        "reg": pa.array([settings.reg for settings in grid], pa.float64()),
        "deceptive_weight": pa.array(
            [settings.deceptive_weight for settings in grid], pa.int32()
        ),
        "n_examples": pa.array([n_examples] * len(grid), pa.int64()),
        "mean_auc": pa.array([mean_aucs[settings] for settings in grid], pa.float64()),
        "is_best": pa.array([settings is best for settings in grid]),
    }
    return spark.createDataFrame(pa.table(report))
