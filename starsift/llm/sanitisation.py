"""Redaction of personal data (PII) and of terms that could be used to re-identify it.

Protected entities are the direct identifiers in the corpus plus any caller-supplied words. An
entity e has information content IC(e) = -log p(e), of which a term t discloses PMI(e; t) =
log p(e, t) / (p(e) p(t)), with probabilities estimated over all documents. In texts that mention
the entity, a term that discloses at least IC(e) / alpha is generalised, or redacted if the broader
term also reaches that threshold (Sánchez and Batet, "C-sanitized", 2016).

Entities mentioned in exactly the same texts, such as the editions of a directory, have identical
counts. They are grouped into one *cohort*, and terms are paired with cohorts rather than with
individual entities.

This module uses only built-in Spark functions. Only texts that may mention an entity are shuffled;
the rest just contribute to the term counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.identifiers import (
    extract_digits,
    find_identifiers,
    find_pattern_matches,
    may_contain_identifiers,
)
from starsift.llm.tables import (
    join_on_key,
    typed_literal,
    digest,
    materialise,
    pinned,
    salted_join,
    unique_column_name,
    text_or_empty,
)
from starsift.operators.joins import expanding_join
from starsift.operators.rows import with_column_evaluated_once

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REDACTED]"


def by_prefix(term: Column) -> Column:
    """Generalise a term to its first three characters, as is common for postal codes and years."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


def make_taxonomy_generaliser(
    taxonomy: Mapping[str, str],
) -> Callable[[Column], Column]:
    """Build a generaliser from a small lookup table of lower-case terms to categories.

    Terms missing from the table fall back to :func:`by_prefix`.
    """
    categories = typed_literal(taxonomy, "map<string, string>")
    return lambda term: F.coalesce(F.try_element_at(categories, term), by_prefix(term))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for protected entities and disclosure thresholds.

    With ``alpha`` set to 1, only terms that never occur without the entity are risky; higher values
    are stricter. A term must co-occur with an entity in at least ``min_texts`` distinct texts,
    because a word seen in only one text would otherwise appear to disclose the entity fully.
    ``protected_words`` are treated as entities in addition to the identifiers. ``generalise`` maps
    a lower-case term to a broader term, or to null.
    """

    alpha: float = 1.1
    min_texts: int = 3
    protected_words: Sequence[str] = ()
    generalise: Callable[[Column], Column] = by_prefix

    def __post_init__(self) -> None:
        if self.alpha < 1 or self.min_texts < 1:
            raise ValueError("alpha and min_texts must be at least 1")


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
    output: str = "sanitised",
    spans: str | None = "pii_spans",
) -> DataFrame:
    """Add or replace the ``output`` (sanitised text) and ``spans`` (edited ranges) columns.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``replacement``. The kinds are email, ip, card, phone and protected for entities, and
    generalised and removed for terms. Spans are sorted by start. Identifiers of different kinds may
    overlap, in which case all their characters are removed and a fully nested identifier gets no
    placeholder.

    Null texts stay null and have no spans, and texts that mention no entity are unchanged. No rows
    are dropped. Duplicate texts each count towards the probabilities, but only once towards
    ``policy.min_texts``.
    """
    edits_column = unique_column_name(docs, "edits")
    is_candidate = _may_contain_entities(text_or_empty(text), policy)
    edits = _plan_edits(docs.select(text_or_empty(text).alias("text")), policy).toDF(
        "key", edits_column
    )
    with_edits = join_on_key(
        docs.filter(is_candidate), digest(text_or_empty(text)), edits, join=salted_join
    )
    with_edits = with_edits.union(
        docs.filter(~is_candidate).withColumn(edits_column, F.lit(None))
    )
    new_columns = {
        output: F.coalesce(
            _apply_edits(text_or_empty(text), F.col(edits_column)), F.col(text)
        )
    }
    if spans:
        new_columns[spans] = F.coalesce(F.col(edits_column)["span"], F.array())
    return with_edits.withColumns(new_columns).drop(edits_column)


def disclosures(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
) -> DataFrame:
    """Return the ``entity`` and ``term`` pairs that reach the disclosure threshold.

    Each row includes ``pmi`` and ``information``, both in bits. Entities appear in plain text, so
    the result is as sensitive as the corpus.
    """
    corpus = docs.select(text_or_empty(text).alias("text"))
    texts = _candidate_texts(corpus, policy)
    mentions = materialise(_find_mentions(texts, policy), "mentions")
    entities = materialise(_recurring_entities(texts, mentions, policy), "entities")
    risky_pairs = materialise(
        _find_disclosing_terms(
            corpus, texts, _assign_cohorts(mentions, entities), policy
        ),
        "disclosures",
    )
    return expanding_join(risky_pairs, entities, "cohort").select(
        "entity", "term", "pmi", "information"
    )


@pinned
def _plan_edits(corpus: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    texts = _candidate_texts(corpus, policy)
    mentions = materialise(_find_mentions(texts, policy), "mentions")
    replacements = materialise(
        _risky_terms(corpus, texts, mentions, policy), "risky-terms"
    )
    terms = _locate_terms(texts.join(replacements, "key", "left_semi")).drop("kind")
    term_spans = terms.join(replacements, ["key", "term"])
    return _collect_edits(mentions.unionByName(term_spans, allowMissingColumns=True))


def _may_contain_entities(text: Column, policy: SanitisationPolicy) -> Column:
    if policy.protected_words:
        return may_contain_identifiers(text) | F.arrays_overlap(
            _extract_terms(text), _protected_words(policy)
        )
    return may_contain_identifiers(text)


def _candidate_texts(corpus: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the distinct texts that may mention an entity, with their ``key`` and ``n_copies``."""
    is_candidate = _may_contain_entities(F.col("text"), policy)
    text_counts = (
        corpus.filter(is_candidate).groupBy("text").agg(F.count("*").alias("n_copies"))
    )
    return materialise(text_counts.withColumn("key", digest(F.col("text"))), "texts")


def _find_mentions(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Locate entity mentions, normalising case and separators so variants share one ``entity``."""
    mentions = find_identifiers(texts)
    if policy.protected_words:
        words = _locate_terms(texts).filter(
            F.array_contains(_protected_words(policy), F.col("term"))
        )
        mentions = mentions.unionByName(
            words.drop("term").withColumn("kind", F.lit("protected"))
        )
    normalised = F.when(
        F.col("kind").isin("card", "phone"), extract_digits(F.col("value"))
    )
    return mentions.withColumns(
        {
            "entity": F.concat_ws(":", "kind", normalised.otherwise(F.lower("value"))),
            "replacement": F.concat(F.lit("["), F.upper("kind"), F.lit("]")),
        }
    )


def _recurring_entities(
    texts: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each ``entity`` mentioned in at least ``policy.min_texts`` distinct texts.

    Its ``cohort`` is a hash of that set of texts.
    """
    text_entities = (
        mentions.select("key", "entity").distinct().join(texts.drop("text"), "key")
    )
    hash_parts = (F.bit_xor(F.xxhash64(F.lit(seed), "key")) for seed in range(2))
    entity_counts = text_entities.groupBy("entity").agg(
        F.count("*").alias("n_texts"),
        F.sum("n_copies").alias("n_entity"),
        F.struct(*hash_parts).alias("cohort"),
    )
    return entity_counts.filter(F.col("n_texts") >= policy.min_texts).drop("n_texts")


def _assign_cohorts(mentions: DataFrame, entities: DataFrame) -> DataFrame:
    """Pair each text's ``key`` with each distinct ``cohort`` of the ``entities`` it mentions."""
    text_entities = salted_join(mentions.select("key", "entity"), entities, "entity")
    return materialise(text_entities.drop("entity").distinct(), "cohorts")


def _find_disclosing_terms(
    corpus: DataFrame,
    texts: DataFrame,
    text_cohorts: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    def explode_terms(df: DataFrame) -> DataFrame:
        generalised = F.array_compact(
            F.transform("terms", lambda term: policy.generalise(term))
        )
        with_terms = with_column_evaluated_once(df, "terms", _extract_terms()).drop(
            "text"
        )
        return with_terms.withColumn(
            "term", F.explode(F.array_union("terms", generalised))
        )

    cooccurrences = (
        explode_terms(texts.join(text_cohorts, "key"))
        .groupBy("term", "cohort", "n_entity")
        .agg(F.count("*").alias("n_texts"), F.sum("n_copies").alias("n_both"))
        .filter(F.col("n_texts") >= policy.min_texts)
    )
    doc_frequencies = (
        explode_terms(corpus).groupBy("term").agg(F.count("*").alias("n_term"))
    )
    information = F.log2(corpus.count() / F.col("n_entity"))
    pmi = information + F.log2(F.col("n_both") / F.col("n_term"))
    return (
        salted_join(
            materialise(cooccurrences, "co-occurrences"), doc_frequencies, "term"
        )
        .filter((pmi > 0) & (pmi >= information / policy.alpha))
        .select("cohort", "term", pmi.alias("pmi"), information.alias("information"))
    )


def _risky_terms(
    corpus: DataFrame, texts: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the ``kind`` and ``replacement`` for each risky ``term``, per text ``key``."""
    text_cohorts = _assign_cohorts(
        mentions, _recurring_entities(texts, mentions, policy)
    )
    risky_pairs = _find_disclosing_terms(corpus, texts, text_cohorts, policy)
    risky_pairs = materialise(
        risky_pairs.select(F.struct("cohort", "term").alias("pair")), "disclosures"
    )
    terms = texts.join(text_cohorts, "key").select(
        "key", "cohort", F.explode(_extract_terms()).alias("own")
    )
    generalised = policy.generalise(F.col("own"))
    variants = terms.withColumn(
        "term", F.explode(F.array_compact(F.array("own", generalised)))
    )
    matches = salted_join(
        variants.withColumn("pair", F.struct("cohort", "term")), risky_pairs, "pair"
    )
    term_flags = matches.groupBy("key", "own").agg(
        F.bool_or(F.col("term") == F.col("own")).alias("risky"),
        F.bool_and(F.col("term") != generalised).alias("broader_is_safe"),
    )
    can_generalise = F.col("broader_is_safe")
    return term_flags.filter("risky").select(
        "key",
        F.col("own").alias("term"),
        F.when(can_generalise, "generalised").otherwise("removed").alias("kind"),
        F.when(can_generalise, generalised)
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement"),
    )


def _collect_edits(matches: DataFrame) -> DataFrame:
    """Collect each text's spans in order, dropping terms nested inside entities.

    Each edit's ``covered`` field is the largest end byte offset of the preceding spans.
    """
    is_term = F.col("entity").isNull()
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), is_term, "kind"
    )
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    ranked = matches.withColumns(
        {
            "place": F.row_number().over(span_window),
            "covered": F.zeroifnull(F.max("byte_end").over(preceding_window)),
        }
    )
    span = F.struct("kind", "start", "end", "replacement").alias("span")
    edit = F.struct("place", "covered", "byte_start", "byte_end", span)
    filtered = ranked.filter(~is_term | (F.col("byte_end") > F.col("covered")))
    return filtered.groupBy("key").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Return the edited text, or null if ``edits`` is null.

    Slicing by byte offset avoids rescanning the text from the start.
    """

    def rebuild_text(raw: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return raw.substr(start + 1, end - start).cast("string")

        def render_edit(edit: Column) -> Column:
            replacement = F.when(
                edit.byte_end > edit.covered, edit.span.replacement
            ).otherwise("")
            return F.concat(decode_slice(edit.covered, edit.byte_start), replacement)

        tail = decode_slice(F.array_max(edits["byte_end"]), F.length(raw))
        return F.concat(F.array_join(F.transform(edits, render_edit), ""), tail)

    # Wrap the bytes in a one-element array so the text is cast once rather than once per edit.
    return F.when(
        edits.isNotNull(),
        F.get(F.transform(F.array(text.cast("binary")), rebuild_text), 0),
    )


def _extract_terms(text: Column | str = "text") -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _locate_terms(texts: DataFrame) -> DataFrame:
    return find_pattern_matches(texts, {"term": TERM_PATTERN}).withColumn(
        "term", F.lower("value")
    )


def _protected_words(policy: SanitisationPolicy) -> Column:
    return typed_literal(
        [word.lower() for word in policy.protected_words], "array<string>"
    )
