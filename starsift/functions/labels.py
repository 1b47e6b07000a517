"""Review class labels and deterministic sampling for splitting labelled examples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECEPTIVE = 0.0
GENUINE = 1.0


def class_label(corpus_label: Column) -> Column:
    """Map the corpus labels -1 and 1 to the classifier's ``DECEPTIVE`` and ``GENUINE``."""
    return F.when(corpus_label == -1, DECEPTIVE).when(corpus_label == 1, GENUINE)


def is_deceptive(column: str = "label") -> Column:
    """Return whether a label or prediction is ``DECEPTIVE``."""
    return F.col(column) == DECEPTIVE


def is_genuine(column: str = "label") -> Column:
    """Return whether a label or prediction is ``GENUINE``."""
    return F.col(column) == GENUINE


def deterministic_uniform(key_col: str, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is independent of row order, partitioning and task retries.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
