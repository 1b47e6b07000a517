"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule has a sequence of cutoffs (strictness levels) from lenient to strict, fixed before any
label is seen. Within each stratum, all rules are tightened together, one level at a time, while an
exact binomial test on labelled good documents shows that the false rejection rate is at most
``risk``. Fixed-sequence testing (stopping at the first failure) corrects for multiple levels, and a
Bonferroni correction for multiple strata (Angelopoulos et al., "Learn then Test", 2021).

Each rule is then relaxed to the level that best separates the labels. This rejects a subset of what
the certified cutoffs reject, so the guarantee still holds, and a rule that catches no bad documents
cannot reject good ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    enumerate_segments,
    flatten_bytes,
    ngram_hashes,
    map_column,
    mix64,
    duplicate_mask,
    segment_sums,
    word_hashes,
)
from starsift.llm.tables import (
    join_on_key,
    materialise,
    unique_column_name,
    text_or_empty,
)
from starsift.operators.joins import lookup_join

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents whose ``signal``, a SQL expression, crosses a cutoff.

    ``cutoffs`` are ordered from lenient to strict: descending for an upper limit, ascending for a
    lower limit. A null signal passes.
    """

    name: str
    signal: str
    cutoffs: tuple[float, ...]
    upper_limit: bool = True

    def __post_init__(self) -> None:
        if not self.cutoffs or list(self.cutoffs) != sorted(
            self.cutoffs, reverse=self.upper_limit
        ):
            raise ValueError(
                f"the cutoffs of {self.name} must run from lenient to strict"
            )

    def rejects(self, cutoff: Column) -> Column:
        """Return whether a document violates the rule at ``cutoff``. A null cutoff never rejects."""
        signal = F.expr(self.signal)
        return F.coalesce(
            signal > cutoff if self.upper_limit else signal < cutoff, F.lit(False)
        )

    def first_rung(self) -> Column:
        """Return the index of the most lenient cutoff that rejects a document, or null."""
        levels = enumerate(self.cutoffs)
        return F.coalesce(
            *(F.when(self.rejects(F.lit(cutoff)), level) for level, cutoff in levels)
        )


_MEAN_WORD_LENGTH_SQL = "try_divide(word_chars, n_words)"
RULES = (
    QualityRule(
        "symbols",
        "try_divide(n_symbols, n_words)",
        (2, 1, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02),
    ),
    QualityRule(
        "dup_lines",
        "try_divide(n_dup_lines, n_lines)",
        (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
    ),
    QualityRule("long_words", _MEAN_WORD_LENGTH_SQL, (40, 25, 18, 14, 12, 10, 9, 8)),
    QualityRule(
        "short_words",
        _MEAN_WORD_LENGTH_SQL,
        (1.2, 1.5, 1.8, 2, 2.5, 3, 3.3, 3.6),
        upper_limit=False,
    ),
    QualityRule(
        "few_words", "n_words", (10, 10, 11, 12, 15, 20, 30, 50), upper_limit=False
    ),
)

_CALIBRATION_SCHEMA = "struct<cutoffs: map<string, double>, n_good: bigint, n_rungs: int, risk_bound: double>"


def add_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace :data:`COUNT_COLUMNS` and ``base_failed``, computed over each full text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text. A
    text fails the base rules if it has fewer than 10 words or more than 20% of them are repeated,
    so null and empty texts fail with all counts 0.
    """
    metrics_column = unique_column_name(docs, "counts")
    fields = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    metrics = map_column(
        docs, text_or_empty(text), _compute_batch_metrics, f"struct<{fields}>"
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    return (
        docs.withColumn(metrics_column, metrics)
        .withColumns({name: F.col(metrics_column)[name] for name in COUNT_COLUMNS})
        .drop(metrics_column)
        .withColumn("base_failed", base_failed)
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
    id_column: str = "doc_id",
) -> DataFrame:
    """Calibrate cutoffs per ``stratum`` using all ``labels``, whose ``quality`` is 1 or 0.

    With probability ``confidence``, jointly across all strata, the cutoffs reject at most a
    fraction ``risk`` of the good documents that pass the base rules, provided the labelled ones are
    a random sample of them. Each output row has the ``cutoffs`` by rule, the number of good labels
    (``n_good``), the number of certified levels (``n_rungs``) and the Clopper-Pearson
    ``risk_bound`` at the strictest certified level.

    A stratum with too few good labels gets no cutoffs, and null is treated as its own stratum.
    Duplicate documents count once. Labels that are null, have no id or conflict are ignored.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    consistent_labels = (
        labels.groupBy(F.col(id_column).alias("id"))
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .filter("low = high")
        .select("id", (F.col("low") == 1).alias("good"))
    )
    candidates = metrics_df.filter(~F.col("base_failed")).select(
        F.col(id_column).alias("id"),
        F.col(stratum).alias("stratum"),
        F.array(*(rule.first_rung() for rule in rules)).alias("rungs"),
    )
    holdout = candidates.distinct().join(consistent_labels, "id")
    label_counts = materialise(
        holdout.groupBy("stratum", "good", "rungs").count(), "tallies"
    )
    alpha = (1 - confidence) / max(label_counts.select("stratum").distinct().count(), 1)

    def calibrate_batch(batch: pa.Array) -> pa.Array:
        results = [
            _choose_cutoffs(histogram, rules, risk, alpha)
            for histogram in batch.to_pylist()
        ]
        field_types = [
            pa.map_(pa.string(), pa.float64()),
            pa.int64(),
            pa.int32(),
            pa.float64(),
        ]
        field_names = ["cutoffs", "n_good", "n_rungs", "risk_bound"]
        return pa.array(results, pa.struct(zip(field_names, field_types, strict=True)))

    # Histogram size is bounded by the number of level combinations, regardless of the label count.
    histogram = F.collect_list(F.struct("good", "rungs", "count"))
    strata = label_counts.groupBy("stratum").agg(histogram.alias("tally"))
    calibration = map_column(
        strata, F.col("tally"), calibrate_batch, _CALIBRATION_SCHEMA
    ).alias("chosen")
    return materialise(
        strata.select("stratum", calibration).select("stratum", "chosen.*"), "cutoffs"
    )


def apply_cutoffs(
    metrics_df: DataFrame,
    calibration: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add or replace each row's ``broken_rules`` array and ``kept`` flag.

    Only the base rules apply to strata missing from ``calibration``.
    """
    cutoffs_column = unique_column_name(metrics_df, "cutoffs")
    by_stratum = calibration.select(F.struct("stratum"), "cutoffs").toDF(
        "key", cutoffs_column
    )
    violations = (
        F.when(rule.rejects(F.col(cutoffs_column)[rule.name]), rule.name)
        for rule in rules
    )
    return (
        join_on_key(
            metrics_df,
            F.struct(F.col(stratum).alias("stratum")),
            by_stratum,
            join=lookup_join,
        )
        .withColumn("broken_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop(cutoffs_column)
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that pass both the base and calibrated rules, unchanged.

    Metrics are computed twice, once to calibrate and once to filter, to avoid shuffling the texts.
    """
    packed = docs.select(F.struct("*"), id_column, stratum, text)
    metrics_df = add_quality_metrics(packed.toDF("row", "doc_id", "stratum", "text"))
    doc_labels = labels.select(F.col(id_column).alias("doc_id"), "quality")
    calibration = calibrate_cutoffs(metrics_df, doc_labels, "stratum", risk, confidence)
    return (
        apply_cutoffs(metrics_df, calibration, "stratum").filter("kept").select("row.*")
    )


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the exact probability of at most ``k`` successes in ``n`` trials (``0 < p < 1``)."""
    steps = np.arange(k)
    log_ratios = np.log((n - steps) / (steps + 1)) + math.log(p / (1 - p))
    log_terms = n * math.log1p(-p) + np.concatenate([[0], np.cumsum(log_ratios)])
    return math.exp(np.logaddexp.reduce(log_terms))


def clopper_pearson_upper_bound(k: int, n: int, alpha: float) -> float:
    """Return the upper ``1 - alpha`` Clopper-Pearson bound for ``k`` successes in ``n`` trials."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (low, mid) if binomial_cdf(k, n, mid) <= alpha else (mid, high)
    return high


def _choose_cutoffs(
    histogram: list[dict], rules: Sequence[QualityRule], risk: float, alpha: float
) -> tuple:
    levels = np.array([row["rungs"] for row in histogram], float)
    good_counts = np.array([row["count"] * row["good"] for row in histogram])
    bad_counts = np.array([row["count"] for row in histogram]) - good_counts
    n_good = int(good_counts.sum())
    n_levels = 0
    risk_bound = 0.0
    while n_levels < max(len(rule.cutoffs) for rule in rules):
        n_false_rejects = int(good_counts[(levels <= n_levels).any(axis=1)].sum())
        if binomial_cdf(n_false_rejects, n_good, risk) > alpha:
            break
        n_levels = n_levels + 1
        risk_bound = clopper_pearson_upper_bound(n_false_rejects, n_good, alpha)
    cutoffs = []
    for rule, rule_levels in zip(rules, levels.T, strict=True):
        certified = rule.cutoffs[:n_levels]
        gains = [
            (bad_counts - good_counts)[rule_levels <= level].sum()
            for level in range(len(certified))
        ]
        if max(gains, default=0) > 0:
            cutoffs.append((rule.name, float(certified[np.argmax(gains)])))
    return cutoffs, n_good, n_levels, risk_bound


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    data, byte_offsets = flatten_bytes(texts)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), byte_offsets))

    hashes, word_offsets = word_hashes(texts)
    raw_texts = texts.cast(pa.binary()).to_pylist()
    lines_per_text = [
        [line for line in raw.split(b"\n") if line.strip()] for raw in raw_texts
    ]
    counts = (
        np.diff(word_offsets),
        np.asarray(pc.utf8_length(texts)) - count_bytes(_IS_SPACE),
        count_bytes(_IS_SYMBOL),
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(hashes, word_offsets),
    )
    return pa.StructArray.from_arrays(
        [pa.array(count, pa.int64()) for count in counts], COUNT_COLUMNS
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_idx, positions = enumerate_segments(
        np.maximum(np.diff(offsets) - _REPEAT_WINDOW + 1, 0)
    )
    starts = offsets[text_idx] + positions
    window_hashes = ngram_hashes(hashes, _REPEAT_WINDOW)[starts] + mix64(
        text_idx.astype(np.uint64)
    )
    repeat_starts = starts[duplicate_mask(window_hashes)]
    is_repeated = np.zeros(len(hashes), bool)
    for shift in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return segment_sums(is_repeated, offsets)
