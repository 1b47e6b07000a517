"""Extract *terms* from review text: tokenize, lemmatize and remove stop words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import tokenize_words
from starsift.operators.joins import Lookup, lookup_join, summarise_per_key
from starsift.operators.ranking import top_k_per_group
from starsift.operators.rows import with_column_evaluated_once
from starsift.session import rows_per_task, get_text_bytes_per_task

CLOUD_SIZE = 100


@dataclass(frozen=True)
class Lexicon:
    """Lookup tables and tokenizer options for term extraction.

    The optional ``dictionary`` has one ``lemma`` per ``form``, and ``stop_words`` has one ``word``
    per row. ``lowercase`` lowercases the text before the lookup. ``keep_breaks`` treats line
    breaks as word separators. Both tables depend only on the language, so their size does not
    grow with the number of reviews.
    """

    dictionary: DataFrame | None
    stop_words: DataFrame
    lowercase: bool = True
    keep_breaks: bool = False


def lemmatize(words: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """Add ``term``: the lemma of ``word``, or the word itself if it is not in the dictionary."""
    if dictionary is None:
        return words.withColumn("term", F.col("word"))
    lemmas = dictionary.select(
        F.col("form").alias("word"), F.col("lemma").alias("term")
    )
    joined = lookup_join(words, lemmas, "word", "left", bounded=True)
    return joined.withColumn("term", F.coalesce("term", "word"))


def mark_stop_words(df: DataFrame, stop_words: DataFrame, column: str) -> DataFrame:
    """Add ``is_stop``: whether ``column`` is a stop word, ignoring case."""
    stop_flags = stop_words.select(
        F.lower("word").alias("_folded"), F.lit(True).alias("is_stop")
    )
    lowercased = df.withColumn("_folded", F.lower(column))
    marked = lookup_join(
        lowercased, stop_flags.distinct(), "_folded", "left", bounded=True
    )
    return marked.select(*df.columns, F.col("is_stop").isNotNull().alias("is_stop"))


def remove_stop_words(df: DataFrame, stop_words: DataFrame, column: str) -> DataFrame:
    """Drop the rows whose ``column`` is a stop word, ignoring case."""
    return (
        mark_stop_words(df, stop_words, column)
        .filter(~F.col("is_stop"))
        .drop("is_stop")
    )


def extract_review_terms(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Explode ``text`` into one row per ``term`` occurrence, keeping the other review columns."""
    words = F.explode(tokenize_words("text", lexicon.lowercase, lexicon.keep_breaks))
    terms = lemmatize(
        reviews.withColumn("word", words).drop("text"), lexicon.dictionary
    )
    return remove_stop_words(terms.drop("word"), lexicon.stop_words, "term")


def term_counts(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the occurrences of each term per business as ``n``. Also supports streaming input.

    Terms are pre-aggregated within each partition and only the counts are shuffled, so a
    business's text is never collected into a single task.
    """
    terms = extract_review_terms(reviews.dropna(subset="business_id"), lexicon)
    return terms.groupBy("business_id", "term").agg(F.count("*").alias("n"))


def aggregate_per_business(
    reviews: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, a per-business text aggregation, while keeping task size bounded.

    When a business's reviews are spread across partitions, the partial counts are larger than the
    text. The text is therefore shuffled instead, unless the business has too much for one task.
    """
    spark = reviews.sparkSession
    row_load = F.zeroifnull(F.octet_length("text")) / get_text_bytes_per_task(
        spark
    ) + 1 / rows_per_task(spark)
    keyed_reviews = reviews.filter(F.col("business_id").isNotNull())
    return summarise_per_key(keyed_reviews, "business_id", aggregate, row_load)


def top_terms(counts: DataFrame, k: int = CLOUD_SIZE) -> DataFrame:
    """Return each business's top ``k`` terms, with ``weight`` relative to its highest count."""
    top_k = top_k_per_group(counts, ["business_id"], [F.desc("n"), "term"], k)
    max_count = F.max("n").over(Window.partitionBy("business_id"))
    return top_k.withColumn("weight", F.col("n") / max_count)


def build_lemma_sequences(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build ordered ``words``, ``lemmas`` and ``terms`` arrays from deduplicated reviews.

    Words stay in arrays because exploding them takes many times the space of the text and needs
    a sort to restore their order. Explode and join is used only if the lexicon is too large to
    broadcast.
    """
    words = tokenize_words("text", lexicon.lowercase, lexicon.keep_breaks)
    lists = reviews.select("review_id", words.alias("words"))
    dictionary = lexicon.dictionary
    if dictionary is None:
        dictionary = reviews.sparkSession.range(0).selectExpr(
            "'' AS form", "'' AS lemma"
        )
    lemma_lookup = Lookup(dictionary.select("form", "lemma"), "form", bounded=True)
    stop_lookup = Lookup(lexicon.stop_words, "word", bounded=True)
    lemmatizer = (
        _lemmatize_with_arrow
        if lemma_lookup.is_broadcast and stop_lookup.is_broadcast
        else _lemmatize_with_join
    )
    return lemmatizer(lists, lemma_lookup.table, stop_lookup.table)


def _lemmatize_with_arrow(
    lists: DataFrame, dictionary: DataFrame, stop_words: DataFrame
) -> DataFrame:
    forms = lemmatize(dictionary.select(F.col("form").alias("word")), dictionary)
    tables = mark_stop_words(forms, stop_words, "term"), stop_words.select(
        F.lower("word")
    )
    broadcast_tables = lists.sparkSession.sparkContext.broadcast(
        [table.toArrow() for table in tables]
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def lemmatize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (
            column.combine_chunks()
            for table in broadcast_tables.value
            for column in table.columns
        )
        dict_forms, dict_lemmas, dict_is_stop, stop_list = columns
        for batch in batches:
            words = batch["words"].flatten()
            dict_indices = pc.index_in(words, value_set=dict_forms)
            lemmas = pc.coalesce(dict_lemmas.take(dict_indices), words)
            is_stop = pc.coalesce(
                dict_is_stop.take(dict_indices),
                pc.is_in(pc.ascii_lower(words), stop_list),
            )
            term_indices = np.flatnonzero(pc.invert(is_stop))
            offsets = np.append(0, np.cumsum(batch["words"].value_lengths()))
            terms = pa.ListArray.from_arrays(
                np.searchsorted(term_indices, offsets), lemmas.take(term_indices)
            )
            with_lemmas = batch.append_column(
                "lemmas", pa.ListArray.from_arrays(offsets, lemmas)
            )
            yield with_lemmas.append_column("terms", terms)

    output_template = lists.withColumns(
        {"lemmas": F.col("words"), "terms": F.col("words")}
    )
    return lists.mapInArrow(lemmatize_batches, output_template.schema)


def _lemmatize_with_join(
    lists: DataFrame, dictionary: DataFrame, stop_words: DataFrame
) -> DataFrame:
    exploded = lists.select(
        "review_id", F.posexplode_outer("words").alias("position", "word")
    )
    marked = mark_stop_words(lemmatize(exploded, dictionary), stop_words, "term")
    non_stop_term = F.when(~F.col("is_stop"), F.col("term")).alias("kept")
    entry = F.when(
        F.col("word").isNotNull(), F.struct("position", "word", "term", non_stop_term)
    )
    # Build the struct outside the aggregate, which would interpret it instead of using codegen.
    ordered = (
        with_column_evaluated_once(marked, "entry", entry)
        .groupBy("review_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    return ordered.select(
        "review_id",
        F.col("entries.word").alias("words"),
        F.col("entries.term").alias("lemmas"),
        F.array_compact("entries.kept").alias("terms"),
    )
