"""The deception classifier: logistic regression on TF-IDF of hashed tokens.

A model is a plain MLlib ``PipelineModel`` that reads the column ``model_text``. It includes its own
preprocessing and IDF weights, so each review is scored independently of the others.
"""

from __future__ import annotations

import hashlib
import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import DECEPTIVE, GENUINE, is_deceptive
from starsift.functions.text import tokenize_sql
from starsift.operators.examples import DECEPTIVE_WEIGHT
from starsift.operators.features import MIN_DOC_FREQ, N_BUCKETS
from starsift.operators.hashing import hashed_counts
from starsift.operators.rows import with_column_evaluated_once
from starsift.scratch import cached, checkpoint
from starsift.sources.exports import check_safe_to_overwrite

logger = logging.getLogger(__name__)

MODEL_INPUT = "model_text"

SOLVER_PARTITIONS = 4

# Finite substitute for the infinite log odds of a model trained on a single class.
_SATURATION_LOG_ODDS = 750.0


@dataclass(frozen=True)
class Settings:
    """Logistic regression hyperparameters. ``reg`` is an L2 penalty, or L1 if ``elastic_net`` is 1.

    ``n_partitions`` is the number of tasks per solver iteration; allow about one per 250,000
    examples. It determines floating-point summation order, which affects a fit that stops before
    convergence. It is therefore a model setting, never derived from the cluster or the input.
    """

    reg: float = 0.0
    deceptive_weight: int = DECEPTIVE_WEIGHT
    elastic_net: float = 0.0
    max_iterations: int = 100
    n_partitions: int = SOLVER_PARTITIONS


DEFAULT_SETTINGS = Settings()


def train_classifier(
    examples: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> PipelineModel:
    """Fit a model on all ``examples``, which have one ``review`` and ``label`` per ``user_id``."""
    with cached(hashed_examples(examples, settings.n_partitions)) as hashed:
        training_set = TrainingSet(hashed)
    return assemble_pipeline_model(training_set.fit(settings))


def score_reviews(
    model: PipelineModel, reviews: DataFrame, text_col: str, log_odds: bool = False
) -> DataFrame:
    """Score ``text_col`` with :func:`apply_model`, treating nulls as empty strings."""
    df = reviews.withColumn(MODEL_INPUT, F.col(text_col))
    return apply_model(model, df, log_odds).drop(MODEL_INPUT)


def bucket_contributions(model: PipelineModel) -> np.ndarray:
    """Return each hash bucket's contribution to the log odds of deception per token occurrence."""
    *_, idf_model, lr_model = model.stages
    return -idf_model.idf.toArray() * lr_model.coefficients.toArray()


def with_bucket(df: DataFrame, token_col: str) -> DataFrame:
    """Add the hash ``bucket`` of ``token_col``, which is the same for every model."""
    hashed = (
        _build_hashing_pipeline()
        .stages[-1]
        .transform(df.withColumn("_tokens", F.array(token_col)))
    )
    return hashed.select(
        *df.columns, F.unwrap_udt("_counts")["indices"][0].alias("bucket")
    )


def model_id(model: PipelineModel) -> str:
    """Return a hash of the model's learned parameters, independent of where it is saved."""
    params = np.append(bucket_contributions(model), model.stages[-1].intercept)
    # Adding zero normalizes -0.0 to 0.0, since saving does not preserve the sign of zero.
    return hashlib.sha256((params + 0.0).tobytes()).hexdigest()[:16]


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing model at ``path``."""
    check_safe_to_overwrite(spark, path, own="metadata|stages")
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`."""
    return PipelineModel.load(path)


def repartition_for_solver(examples: DataFrame, n_partitions: int) -> DataFrame:
    """Partition and sort examples by ``user_id``.

    This makes floating-point summation order deterministic within each task, so refitting gives
    the same model regardless of input order.
    """
    return examples.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")


def hashed_examples(examples: DataFrame, n_partitions: int) -> DataFrame:
    """Replace ``review`` with hashed term frequencies and repartition for the solver."""
    hashed = _transform(
        _build_hashing_pipeline(), examples.withColumnRenamed("review", MODEL_INPUT)
    )
    return repartition_for_solver(
        hashed.select("user_id", "label", "_counts"), n_partitions
    )


class TrainingSet:
    """TF-IDF features fitted on hashed examples and checkpointed for reuse across fits."""

    def __init__(self, hashed: DataFrame):
        if hashed.isEmpty():
            logger.warning(
                "there are no training examples, so the model will flag nothing"
            )
            placeholder = hashed.sparkSession.range(1).select(
                F.lit("").alias(MODEL_INPUT), F.lit(GENUINE).alias("label")
            )
            hashed = _build_hashing_pipeline().transform(placeholder)
        idf = IDF(inputCol="_counts", outputCol="_features", minDocFreq=MIN_DOC_FREQ)
        self._idf = idf.fit(hashed)
        # Truncate the lineage, which is serialized every iteration and recomputed on executor loss.
        self._features = checkpoint(
            self._idf.transform(hashed).select("label", "_features")
        )

    def fit(self, settings: Settings) -> PipelineModel:
        """Fit a model that scores already hashed rows."""
        weight = F.when(is_deceptive(), float(settings.deceptive_weight)).otherwise(1.0)
        lr_model = LogisticRegression(
            family="binomial",
            featuresCol="_features",
            weightCol="_weight",
            rawPredictionCol="_margin",
            probabilityCol="_probability",
            predictionCol="_class",
            regParam=settings.reg,
            elasticNetParam=settings.elastic_net,
            maxIter=settings.max_iterations,
        ).fit(self._features.withColumn("_weight", weight))
        return PipelineModel([self._idf, lr_model])


def assemble_pipeline_model(fitted: PipelineModel) -> PipelineModel:
    """Prepend the tokenization and hashing stages to a model from :meth:`TrainingSet.fit`."""
    return PipelineModel([*_build_hashing_pipeline().stages, *fitted.stages])


def apply_model(
    model: PipelineModel, df: DataFrame, log_odds: bool = False
) -> DataFrame:
    """Add ``p_genuine`` and ``prediction`` to a DataFrame that has the model's input column.

    If ``log_odds`` is set, also add the log odds of deception. These are always finite and still
    distinguish reviews whose probability has rounded to 0 or 1.
    """
    p_genuine = vector_to_array("_probability")[1]
    scored = with_column_evaluated_once(_transform(model, df), "p_genuine", p_genuine)
    new_cols = [
        F.when(F.col("p_genuine") > 0.5, GENUINE)
        .otherwise(DECEPTIVE)
        .alias("prediction")
    ]
    if log_odds:
        margin = vector_to_array("_margin")[0]
        if math.isinf(model.stages[-1].intercept):
            margin = F.signum(margin) * _SATURATION_LOG_ODDS
        new_cols.append(margin.alias("log_odds"))
    return scored.select(*df.columns, "p_genuine", *new_cols)


def _transform(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply ``model`` like ``model.transform``, but with vectorized token hashing."""
    for stage in model.stages:
        if isinstance(stage, HashingTF) and not stage.getBinary():
            counts = hashed_counts(stage.getInputCol(), stage.getNumFeatures())
            df = df.withColumn(stage.getOutputCol(), counts)
        else:
            df = stage.transform(df)
    return df


def _build_hashing_pipeline() -> PipelineModel:
    statement = f"SELECT *, {tokenize_sql(MODEL_INPUT)} AS _tokens FROM __THIS__"
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="_counts", numFeatures=N_BUCKETS
    )
    return PipelineModel([SQLTransformer(statement=statement), hashing_tf])
