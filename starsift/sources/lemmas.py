"""The lemma dictionary and the stop-word list.

Each dictionary line contains a lemma, a space, and the lemma's tab-separated forms.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lemma_dictionary(lines: DataFrame) -> DataFrame:
    """Return each ``form`` with its minimum ``lemma`` and distinct lemma count, ``n_lemmas``."""
    pairs = _parse_entries(lines).select("lemma", F.explode("forms").alias("form"))
    return pairs.groupBy("form").agg(
        F.min("lemma").alias("lemma"), F.count_distinct("lemma").alias("n_lemmas")
    )


def dictionary_words(lines: DataFrame) -> DataFrame:
    """Return every lemma and form in the dictionary as ``word``, including duplicates."""
    return _parse_entries(lines).select(
        F.explode(F.array_append("forms", F.col("lemma"))).alias("word")
    )


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words as a DataFrame with a ``word`` column."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.range(1).select(F.explode(F.lit(words)).alias("word"))


def _parse_entries(lines: DataFrame) -> DataFrame:
    parts = F.split("line", " ", 2)
    forms = F.transform(F.split(F.get(parts, 1), "\t"), lambda form: F.trim(form))
    return lines.filter(F.instr("line", " ") > 1).select(
        F.get(parts, 0).alias("lemma"), F.array_remove(forms, "").alias("forms")
    )
