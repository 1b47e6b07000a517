"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. A chosen-path forest over MinHash sketches then
generates candidates, and only these are read again and compared in full. Every link is therefore
verified exactly, and full sets are materialised only for the few texts that have a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    sizes_to_offsets,
    enumerate_segments,
    ngram_hashes,
    map_column,
    segment_sums,
    word_hashes,
)
from starsift.llm.blocks import MatchFn, find_components, link_groups
from starsift.llm.chosen_path import Forest, candidate_links, minhash_sketch
from starsift.llm.tables import (
    join_on_key,
    materialise,
    pinned,
    row_key,
    salted_join,
    shuffled_join,
    text_or_empty,
)

_SHINGLE_BYTES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Text is split on ASCII whitespace, with A to Z lower-cased. Each shingle is the 64-bit hash of
    ``shingle_words`` consecutive words; a shorter document becomes a single shingle. Two documents
    are linked if their Jaccard similarity is at least ``percent``. ``recall`` is the probability of
    finding a pair at that threshold, and ``leaf_size`` is the largest node compared exhaustively.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.9999
    leaf_size: int = 200

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )
        if min(self.shingle_words, self.leaf_size) < 1:
            raise ValueError("shingle_words and leaf_size must be positive")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag of each row.

    ``component_id`` is the smallest id in the row's connected component, and rows with that id are
    marked as kept. Text that is null or has no words is never linked. Duplicate rows each produce
    an output row. A null id is linked like any other, but becomes the component id only if the
    component has no other id. Other columns are ignored.
    """
    return _classify(docs, similarity, id_column, text).select(
        F.col("own.doc").alias(id_column),
        "n_shingles",
        F.col("first.doc").alias("component_id"),
        F.col("own.doc").eqNullSafe(F.col("first.doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each :func:`cluster_near_duplicates` cluster.

    Rows are returned unchanged. Those with the same id and text are deduplicated, and other ties
    are broken by hash.
    """
    is_representative = F.col("own.key") == F.col("first.key")
    key_counts = (
        _classify(docs, similarity, id_column, text)
        .groupBy(F.col("own.key").alias("key"), is_representative.alias("is_first"))
        .count()
    )
    duplicate_keys = materialise(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)), "surplus"
    )
    key = row_key(id_column, text)
    unique_docs = join_on_key(docs, key, duplicate_keys.select("key"), "left_anti")
    if duplicate_keys.filter("is_first").isEmpty():
        return unique_docs
    repeated_docs = join_on_key(
        docs, key, duplicate_keys.filter("is_first").select("key"), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_column, text]))


@pinned
def _classify(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text: str
) -> DataFrame:
    """Return each row's ``n_shingles``, identity (``own``) and representative (``first``)."""
    identity = F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("doc"),
        row_key(id_column, text).alias("key"),
    )
    summary = map_column(
        docs,
        text_or_empty(text),
        lambda texts: _summarise_shingles(texts, similarity.shingle_words),
        "struct<n_shingles: bigint, digest: binary, sketch: binary>",
    )
    sketches = docs.select(identity.alias("own"), summary.alias("summary")).select(
        "own", "summary.*"
    )
    sketches = materialise(sketches, "sketches")
    sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "sketch")
        .agg(F.min("own").alias("first"), F.count("*").alias("n_rows"))
    )
    sets = materialise(sets.withColumn("id", F.monotonically_increasing_id()), "sets")

    texts = docs.select(
        row_key(id_column, text).alias("key"), text_or_empty(text).alias("text")
    )
    components = _cluster_shingle_sets(sets, texts, similarity).toDF("id", "component")
    duplicate_sets = (
        sets.join(components, "id", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .select("digest", "first", F.coalesce("component", "id").alias("component"))
    )
    duplicate_sets = materialise(duplicate_sets, "shared-sets")
    representatives = materialise(
        duplicate_sets.groupBy("component").agg(F.min("first").alias("first")), "firsts"
    )
    clusters = salted_join(
        duplicate_sets.drop("first"), representatives, "component"
    ).drop("component")
    return salted_join(sketches.drop("sketch"), clusters, "digest", "left").select(
        "own", "n_shingles", F.coalesce("first", "own").alias("first")
    )


def _cluster_shingle_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find connected components of the distinct shingle sets, verifying each link on full sets."""
    forest = Forest(similarity.percent / 100, similarity.recall)
    clusters = find_components(candidate_links(sets, forest, similarity.leaf_size))
    n_bytes = F.col("n_shingles") * _SHINGLE_BYTES
    candidates = clusters.join(sets, "id").select(
        "group", "id", "first.key", n_bytes.alias("bytes")
    )
    candidates = materialise(candidates, "candidates")

    def serialise_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = _shingle_sets(batch, similarity.shingle_words)
        return pa.array([shingles.tobytes() for shingles in shingle_sets], pa.binary())

    candidate_texts = shuffled_join(
        texts, candidates.select("key", "id"), "key"
    ).dropDuplicates(["id"])
    payload = map_column(candidate_texts, F.col("text"), serialise_shingles, "binary")
    full_sets = materialise(
        candidate_texts.select("id", payload.alias("payload")), "full-sets"
    )
    links = link_groups(
        candidates, full_sets, lambda block: _exact_matcher(block, similarity.percent)
    )
    return find_components(links)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, offsets = word_hashes(pc.ascii_lower(texts))
    shingles = ngram_hashes(words, width)
    for start, end in pairwise(offsets):
        if end - start >= width:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            yield ngram_hashes(words[start:end], max(end - start, 1))


def _summarise_shingles(texts: pa.Array, width: int) -> pa.Array:
    summaries = [
        (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            minhash_sketch(shingles),
        )
        for shingles in _shingle_sets(texts, width)
    ]
    fields = {"n_shingles": pa.int64(), "digest": pa.binary(), "sketch": pa.binary()}
    return pa.array(summaries, pa.struct(fields))


def _exact_matcher(packed_sets: np.ndarray, percent: int) -> MatchFn:
    """Build an exact Jaccard matcher that stores each set as a diff from the block's majority set.

    The symmetric difference of two sets equals that of their diffs, and the diffs are small when
    the sets in a block are similar.
    """
    sizes = np.array([len(packed) // _SHINGLE_BYTES for packed in packed_sets])
    set_ids, _ = enumerate_segments(sizes)
    hashes = np.frombuffer(b"".join(packed_sets), np.uint64)
    _, shingles, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_majority = 2 * counts > len(sizes)
    majority = np.flatnonzero(is_majority)
    in_majority = is_majority[shingles]
    is_missing = np.ones((len(sizes), len(majority)), bool)
    is_missing[
        set_ids[in_majority], np.searchsorted(majority, shingles[in_majority])
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    diff_set_ids = np.concatenate([set_ids[~in_majority], missing_rows])
    diffs = np.concatenate([shingles[~in_majority], majority[missing_cols]])[
        np.argsort(diff_set_ids)
    ]
    diff_sizes = np.bincount(diff_set_ids, minlength=len(sizes))
    offsets = sizes_to_offsets(diff_sizes)

    def matches(query: int, candidates: np.ndarray) -> np.ndarray:
        in_query_diff = np.zeros(len(counts), bool)
        in_query_diff[diffs[offsets[query] : offsets[query + 1]]] = True
        diff_overlap = segment_sums(in_query_diff[diffs], offsets)[candidates]
        sym_diff_size = diff_sizes[query] + diff_sizes[candidates] - 2 * diff_overlap
        intersection_size = (sizes[query] + sizes[candidates] - sym_diff_size) // 2
        return 100 * intersection_size >= percent * (intersection_size + sym_diff_size)

    return matches
