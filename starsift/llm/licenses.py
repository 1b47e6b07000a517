"""Detect licence statements in documents with a trained paragraph classifier.

A multinomial logistic regression on binary unigram and bigram features classifies each paragraph
as a licence family or *unknown*. Its probabilities are calibrated on held-out examples. A
prediction is confirmed only if the paragraph also contains most of one of that family's templates.

Scanning uses built-in Spark functions only. Words are broadcast-joined to the model's small
vocabulary, so only each paragraph's feature indices are shuffled.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.license_templates import STOP_WORDS, HARD_NEGATIVES, TEMPLATES
from starsift.llm.tables import (
    join_on_key,
    typed_literal,
    materialise,
    row_key,
    text_or_empty,
)
from starsift.operators.rows import with_column_evaluated_once

UNKNOWN = "unknown"

# A line break ends a paragraph unless it falls inside a sentence.
_PARAGRAPH_BREAK = r"\n(?:(?<![\p{L},]\n)(?<![\p{L},]\r\n)|(?=[ \t\r]*\n))\s*"
_WORD = "[a-z0-9]+"
_EXAMPLES_PER_FAMILY = 120
_WORD_DROPOUT_RATE = 0.08
_HOLDOUT_FRACTION = 0.25
_TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated licence classifier whose size depends only on the templates, not the corpus.

    The first entry of ``families`` is unknown. ``weights`` has one row per entry of ``features``
    and one column per family, and ``intercepts`` has one value per family. ``templates`` stores
    each family's templates as lists of bigram feature indices.
    """

    families: list[str]
    features: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]

    def logits(self, features: Column) -> Column:
        """Compute the logit of each family from an array of feature indices."""
        weights = typed_literal(self.weights, "array<array<double>>")

        def add_weights(scores: Column, feature: Column) -> Column:
            return F.zip_with(
                scores, F.get(weights, feature), lambda score, weight: score + weight
            )

        return F.aggregate(
            features, typed_literal(self.intercepts, "array<double>"), add_weights
        )

    def template_share(self, family: Column, features: Column) -> Column:
        """Return the highest bigram coverage by ``features`` of any template in ``family``."""
        templates = F.get(
            typed_literal(self.templates, "array<array<array<int>>>"), family
        )

        def coverage(bigrams: Column) -> Column:
            return F.size(F.array_intersect(bigrams, features)) / F.size(bigrams)

        return F.array_max(F.transform(templates, coverage))


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    n_background: int = 2000,
    seed: int = 0,
    text: str = "text",
) -> LicenseModel:
    """Train the classifier on templates augmented with word dropout and context from ``docs``.

    At most ``n_background`` distinct paragraphs of up to 2,000 characters are sampled by hash.
    Those that resemble no template form the unknown class, along with hard negatives and random
    sequences of licence words. A quarter of all examples is held out for probability calibration.
    """
    spark = docs.sparkSession
    template_tokens = [
        [_tokenize(template) for template in family]
        for family in [(), *templates.values()]
    ]
    features = sorted(
        {
            gram
            for family in template_tokens
            for words in family
            for gram in _ngram_features(words)
        }
    )
    feature_index = {feature: index for index, feature in enumerate(features)}
    bigram_ids = [
        [sorted(map(feature_index.get, _bigrams(words))) for words in family]
        for family in template_tokens
    ]
    if not all(bigram_ids[1:]) or not all(
        template for family in bigram_ids for template in family
    ):
        raise ValueError("every family needs templates of at least two telling words")

    def encode(words: list[str]) -> list[int]:
        return sorted(
            feature_index[gram]
            for gram in _ngram_features(words)
            if gram in feature_index
        )

    def is_background(words: list[str]) -> bool:
        present = set(encode(words))
        return all(
            2 * len(present.intersection(ids)) < len(ids)
            for family in bigram_ids
            for ids in family
        )

    background = list(
        filter(
            is_background, map(_tokenize, _sample_paragraphs(docs, text, n_background))
        )
    )
    rng = random.Random(seed)
    rows = [
        {
            "label": label,
            "features": encode(words),
            "held_out": rng.random() < _HOLDOUT_FRACTION,
        }
        for label, words in _generate_examples(template_tokens, background, rng)
    ]
    examples = _literal_table(
        spark, rows, "label: int, features: array<int>, held_out: boolean"
    )
    examples = materialise(examples, "license-examples")
    weights, intercepts = _fit(examples.filter(~F.col("held_out")), len(features))
    model = LicenseModel(
        [UNKNOWN, *templates], features, weights, intercepts, bigram_ids
    )
    return _calibrate(model, examples.filter("held_out"))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_template_share: float = 0.7,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace the ``findings``, ``licenses`` and ``license`` columns of each document.

    Every paragraph is classified. A finding records the zero-based ``paragraph`` index, predicted
    ``family``, ``probability`` and ``template_share`` of a paragraph not classified as unknown; it
    is ``confirmed`` if both scores meet their thresholds. ``licenses`` lists the confirmed families
    in order of appearance, and ``license`` is the most probable of them, or ``unknown``.

    Null or empty text has no findings. All rows are preserved, even with null or duplicate ids.
    """
    paragraphs = _paragraph_features(docs, model, id_column, text)
    scored = with_column_evaluated_once(
        paragraphs, "logits", model.logits(F.col("features"))
    )
    scored = with_column_evaluated_once(scored, "top", F.array_max("logits"))
    family = (F.array_position("logits", F.col("top")) - 1).cast("int")
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - F.col("top"))
    )
    predictions = scored.filter(family > 0).select(
        "key",
        "paragraph",
        F.get(typed_literal(model.families, "array<string>"), family).alias("family"),
        (1 / sum_exp).alias("probability"),
        model.template_share(family, F.col("features")).alias("template_share"),
    )
    is_confident = F.col("probability") >= min_probability
    is_confirmed = (
        is_confident & (F.col("template_share") >= min_template_share)
    ).alias("confirmed")
    finding = F.struct(
        "paragraph", "family", "probability", "template_share", is_confirmed
    )
    findings = predictions.groupBy("key").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )

    confirmed_findings = F.filter("findings", lambda x: x.confirmed)
    family_scores = F.transform(
        confirmed_findings, lambda x: F.struct(x.probability, x.family.alias("family"))
    )
    return (
        join_on_key(docs, row_key(id_column, text), findings)
        .withColumn("findings", F.coalesce("findings", F.array()))
        .withColumn("licenses", F.array_distinct(confirmed_findings["family"]))
        .withColumn(
            "license", F.coalesce(F.array_max(family_scores).family, F.lit(UNKNOWN))
        )
    )


def _paragraph_features(
    docs: DataFrame, model: LicenseModel, id_column: str, text: str
) -> DataFrame:
    """Extract ``features`` per paragraph. Paragraphs with none are omitted and count as unknown."""
    spark = docs.sparkSession
    vocabulary_rows = [
        {"gram": gram, "feature": index} for index, gram in enumerate(model.features)
    ]
    vocabulary = _literal_table(spark, vocabulary_rows, "gram: string, feature: int")
    first_words = [
        {"word": word} for word in sorted({gram.split()[0] for gram in model.features})
    ]
    keyed = docs.select(row_key(id_column, text), F.lower(text_or_empty(text))).toDF(
        "key", "text"
    )
    paragraphs = keyed.select("key", F.posexplode(F.split("text", _PARAGRAPH_BREAK)))
    paragraphs = paragraphs.toDF("key", "paragraph", "text")
    words = with_column_evaluated_once(
        paragraphs, "words", F.regexp_extract_all("text", F.lit(_WORD), 0)
    )
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
    return (
        words.select(
            "key", "paragraph", "words", F.posexplode("words").alias("place", "word")
        )
        .join(
            F.broadcast(_literal_table(spark, first_words, "word: string")),
            "word",
            "left_semi",
        )
        .select("key", "paragraph", F.explode(F.array("word", bigram)).alias("gram"))
        .join(F.broadcast(vocabulary), "gram")
        .groupBy("key", "paragraph")
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
    )


def _sample_paragraphs(docs: DataFrame, text: str, count: int) -> list[str]:
    fraction = count / max(docs.count(), 1)
    sampled = docs.filter(F.abs(F.xxhash64(text_or_empty(text)) / 2.0**63) <= fraction)
    paragraphs = sampled.select(
        F.explode(F.split(text_or_empty(text), _PARAGRAPH_BREAK)).alias("text")
    )
    eligible = paragraphs.filter(F.length("text").between(1, 2000)).distinct()
    return [row.text for row in eligible.orderBy(F.xxhash64("text")).take(count)]


def _generate_examples(
    template_tokens: list[list[list[str]]],
    background: list[list[str]],
    rng: random.Random,
) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(label, words)`` for templates with word dropout and context, and for negatives."""
    hard_negatives = list(map(_tokenize, HARD_NEGATIVES))
    contexts = [[], *background]
    license_words = [
        word for family in template_tokens for words in family for word in words
    ]

    def augment(words: list[str]) -> list[str]:
        retained = [word for word in words if rng.random() > _WORD_DROPOUT_RATE]
        prefix = rng.choice(contexts)
        suffix = rng.choice(contexts)
        return prefix[: rng.randrange(20)] + retained + suffix[: rng.randrange(20)]

    for label, family in enumerate(template_tokens):
        for _ in range(_EXAMPLES_PER_FAMILY):
            yield label, augment(rng.choice(family or hard_negatives))
    for _ in range(4 * _EXAMPLES_PER_FAMILY):
        yield 0, rng.choices(license_words, k=rng.randrange(8))
    for words in background:
        yield 0, words


def _fit(examples: DataFrame, n_features: int) -> tuple[list[list[float]], list[float]]:
    vocabulary = [str(index) for index in range(n_features)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "features", "vector", binary=True
    )
    train_df = examples.withColumn("features", F.col("features").cast("array<string>"))
    model = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-3,
        standardization=False,
        tol=1e-4,
    ).fit(vectorizer.transform(train_df))
    return (
        model.coefficientMatrix.toArray().T.tolist(),
        model.interceptVector.toArray().tolist(),
    )


def _calibrate(model: LicenseModel, holdout: DataFrame) -> LicenseModel:
    """Apply the temperature and unknown-class bias from the grid that minimise holdout log loss."""
    grid = [
        {"heat": temperature, "shift": shift}
        for temperature in _TEMPERATURES
        for shift in _UNKNOWN_SHIFTS
    ]
    trials = with_column_evaluated_once(
        holdout, "logits", model.logits(F.col("features"))
    ).select(
        "label",
        "logits",
        F.inline(typed_literal(grid, "array<struct<heat: double, shift: double>>")),
    )

    def adjust_logit(logit: Column, family: Column) -> Column:
        return logit / F.col("heat") + F.when(family == 0, F.col("shift")).otherwise(0)

    scores = F.transform("logits", adjust_logit)
    sum_exp = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + F.exp(score))
    loss = F.sum(F.log(sum_exp) - F.get(scores, F.col("label"))).alias("loss")
    temperature, shift, _ = (
        trials.groupBy("heat", "shift").agg(loss).orderBy("loss", "heat").first()
    )
    unknown_intercept, *other_intercepts = (
        intercept / temperature for intercept in model.intercepts
    )
    weights = [[weight / temperature for weight in row] for row in model.weights]
    return replace(
        model,
        weights=weights,
        intercepts=[unknown_intercept + shift, *other_intercepts],
    )


def _literal_table(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(rows, f"array<struct<{fields}>>"))
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.lower())


def _is_informative(word: str) -> bool:
    return word not in STOP_WORDS and not word.isdigit() and len(word) > 1


def _bigrams(words: list[str]) -> set[str]:
    return {
        " ".join(pair) for pair in pairwise(words) if not STOP_WORDS.issuperset(pair)
    }


def _ngram_features(words: list[str]) -> set[str]:
    return {*filter(_is_informative, words), *_bigrams(words)}
