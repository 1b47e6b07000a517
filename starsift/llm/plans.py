"""Predefined corpus queries that take ``(spark, data_dir)`` and run an operator on a whole table.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding, label) and ``conversations``
(conv_id, turn, role, text). Large outputs such as token ids are reported as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import quality, sharding
from starsift.llm.bpe import Tokenizer, decode_tokens, encode_texts
from starsift.llm.chat import rotate_perspectives
from starsift.llm.embedding_duplicates import embedding_duplicates
from starsift.llm.identifiers import PATTERNS
from starsift.llm.licenses import scan_licenses, train_license_model
from starsift.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from starsift.llm.packing import pack_documents
from starsift.llm.repeats import find_repeats
from starsift.llm.sanitisation import sanitise
from starsift.llm.tables import materialise, text_or_empty
from starsift.operators.sizing import repartition_if_small
from starsift.scratch import scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
N_SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def load_tokenizer(directory: str | None = None) -> Tokenizer:
    """Load the standard tokenizer from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_rank_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = load_tokenizer()
    encoded = encode_texts(read_documents(spark, data_dir), tokenizer)
    ids_string = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_tokens(encoded.select("doc_id", "token_ids"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a ``slot`` in one of 40 byte-balanced shards, using a saved slot map."""
    docs = read_table(spark, data_dir, "documents")
    map_path = scratch_path(spark, "slot-maps")
    sharding.plan_shards(docs, N_SHARDS).save(spark, map_path)
    slot_map = sharding.SlotMap.load(spark, map_path)
    checksum = F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32")
    sharded = sharding.assign_shards(docs, slot_map)
    sharded = materialise(
        sharded.select("doc_id", "size", checksum, "shard", "virtual_slot"), "placed"
    )
    return sharding.number_rows(sharded, ["doc_id", "text_crc32"], "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation from each participant's perspective, with its training spans."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 85% on 3-word shingles."""
    docs = read_documents(spark, data_dir)
    return cluster_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes; return per-document counts and a result digest."""
    annotated = find_repeats(read_documents(spark, data_dir), min_length=400)
    n_bytes = F.octet_length(text_or_empty("text")).cast("bigint")
    return annotated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, sensitive spans and sanitised text digest."""

    def filter_spans(kind: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(*PATTERNS), 256).alias("base_sha256"),
        format_spans(*PATTERNS, "generalised", "removed").alias("spans"),
        F.sha2(text_or_empty("sanitised"), 256).alias("sanitised_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at a cosine threshold of 0.93."""
    return embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document in training sequences of 512 to 8,192 tokens."""
    return pack_texts(read_documents(spark, data_dir), load_tokenizer())


def pack_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Pack documents by BPE token count, reserving one separator token after each."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer)
    return pack_documents(
        encoded.select("doc_id", (F.size("token_ids") + 1).alias("n_tokens"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document, with paragraph-level findings."""
    docs = read_documents(spark, data_dir)
    scanned = scan_licenses(docs, train_license_model(docs))
    return scanned.select("doc_id", "license", "licenses", "findings")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, calibrated per language."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    metrics = materialise(quality.add_quality_metrics(docs).drop("text"), "measured")
    calibration = quality.calibrate_cutoffs(
        metrics, read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality.apply_cutoffs(metrics, calibration)
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )
