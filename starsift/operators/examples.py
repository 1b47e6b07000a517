"""Build labelled examples for the classifier from the corpus text and label files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import is_deceptive, deterministic_uniform
from starsift.functions.parsing import parse_id
from starsift.operators.rows import first_per_key

SEED = 100
TEST_FRACTION = 0.1
DECEPTIVE_WEIGHT = 4


def join_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to labels on user, date and product. Also supports streaming DataFrames."""
    return (
        _with_product_id(texts)
        .withColumnRenamed("line_id", "content_line_id")
        .join(
            labels.withColumnRenamed("line_id", "label_line_id"),
            ["user_id", "date", "prod_id"],
        )
        .select(
            "content_line_id",
            "label_line_id",
            "user_id",
            "prod_id",
            "date",
            "review",
            "label",
        )
    )


def labelled_examples(
    texts: DataFrame, labels: DataFrame, match_product: bool = False
) -> DataFrame:
    """Return one example per user: the first text and label on the earliest date that has both.

    Without ``match_product``, a user who posts twice in a day may get the other post's label.
    Both sides are deduplicated on the join key first to avoid fan-out for very active users.
    """
    order_cols = ["date", "prod_id"] if match_product else ["date"]
    join_keys = ["user_id", *order_cols]
    texts = _with_product_id(texts) if match_product else texts
    first_texts = first_per_key(texts, join_keys, ["line_id"]).drop("line_id")
    first_labels = first_per_key(labels, join_keys, ["line_id"]).drop("line_id")
    examples = first_per_key(
        first_texts.join(first_labels, join_keys), ["user_id"], order_cols
    )
    return examples.select("user_id", "date", "prod_id", "rating", "review", "label")


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels on all columns except ``line_id``, leaving one row per review."""
    return labels.drop("line_id").distinct()


def mark_holdout(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``. Each user's split is stable as the corpus grows or is reordered."""
    return examples.withColumn(
        "is_test", deterministic_uniform("user_id", seed) < test_fraction
    )


def oversample(examples: DataFrame, weight: int = DECEPTIVE_WEIGHT) -> DataFrame:
    """Expand each deceptive example to ``weight`` rows, numbered by ``copy_no`` from 0.

    Intended for estimators without sample weights; this package's classifier uses a weight column.
    """
    max_copy_no = F.when(is_deceptive(), weight - 1).otherwise(0)
    return examples.withColumn("copy_no", F.explode(F.sequence(F.lit(0), max_copy_no)))


def _with_product_id(texts: DataFrame) -> DataFrame:
    return (
        texts.withColumn("prod_id", parse_id("name"))
        .drop("name")
        .dropna(subset="prod_id")
    )
