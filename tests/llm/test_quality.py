"""Quality metrics match a Python reference, and calibrated cutoffs meet their risk bound."""

import math
import random
import re
from collections import Counter

import pytest

from starsift.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df

DOCUMENTS = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def brute_force_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "B\n", "\n", " \r\n", "é#", "🙂\x0b", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    docs = with_clashing_columns(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    rows = quality.add_quality_metrics(docs).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS) and keeps_clashing_columns(
        rows
    )
    assert all(
        brute_force_counts(row.text).items() <= row.asDict().items() for row in rows
    )


def test_applies_cutoffs_only_in_strata_with_enough_labels(spark):
    rows = []
    labels = [(None, 0), (0, None), (1, 0), (2, 1)]
    for lang, count in (("en", 150), (None, 150), ("rare", 20)):
        for i in range(count):
            text = generate_text(len(rows), 40)
            is_low_quality = i % 10 == 9
            labels.append((len(rows), int(not is_low_quality)))
            rows.append(
                (len(rows), text.replace(" ", "### ") if is_low_quality else text, lang)
            )
    rows += [
        (900, None, "en"),
        (901, "too short", "en"),
        (None, generate_text(0, 40), "new"),
        rows[0],
    ]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS, rows))
    filtered_rows = quality.drop_low_quality(
        docs, make_df(spark, LABELS_SCHEMA, labels)
    ).collect()
    counts = Counter((row.lang, "#" in row.text) for row in filtered_rows)
    clean_counts = {
        ("en", False): 136,
        (None, False): 135,
        ("rare", False): 18,
        ("new", False): 1,
    }
    assert counts == clean_counts | {("rare", True): 2} and keeps_clashing_columns(
        filtered_rows
    )


def test_false_rejection_rate_is_bounded_simultaneously_across_strata(spark):
    # High-quality documents have uniform scores, so cutoff c has a false rejection rate of 1 - c.
    # Low-quality scores overlap the top of that range, which favours a low cutoff.
    rule = quality.QualityRule(
        "score", "score", tuple(1 - step / 100 for step in range(1, 50))
    )
    metrics_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "id % 40 AS lang",
        "false AS base_failed",
        "int(id < 20000) AS quality",
        "if(id < 20000, rand(1), 0.6 + 0.4 * rand(2)) AS score",
    )
    strata = quality.calibrate_cutoffs(
        metrics_df, metrics_df, risk=0.1, rules=[rule]
    ).collect()
    assert len(strata) == 40
    for stratum in strata:
        assert 0.02 <= 1 - stratum.cutoffs["score"] <= 0.1 and stratum.risk_bound <= 0.1


def test_handles_empty_inputs(spark):
    docs = make_df(spark, DOCUMENTS, [(1, generate_text(1, 20), "en")])
    labels = make_df(spark, LABELS_SCHEMA, [])
    assert quality.drop_low_quality(docs, labels).count() == 1
    assert quality.drop_low_quality(docs.limit(0), labels).collect() == []


def test_binomial_bounds_are_exact():
    expected_cdf = sum(math.comb(60, k) * 0.2**k * 0.8 ** (60 - k) for k in range(8))
    assert quality.binomial_cdf(7, 60, 0.2) == pytest.approx(expected_cdf)
    assert quality.clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05**0.01
    )
