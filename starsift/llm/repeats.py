"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

The suffix index finds sampled suffixes with a common prefix. This module extends those matches to
the exact duplicate windows and removes them.

A *segment* (one row of ``pieces``) represents the consecutive windows around a matched suffix. Its
``core`` is a fingerprint of the bytes shared by all those windows, ``flanks`` holds the bytes on
either side, and ``lead`` is the length of the left flank. Identical windows belong to segments with
the same core, so segments are sorted by core and compared with their neighbours. A run of equal
cores that is too large for one batch is split into narrower segments with longer cores and sorted
again, so no task has to hold an entire run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    sizes_to_offsets,
    enumerate_segments,
    flatten_bytes,
    map_batches,
    map_column,
    mix64,
    duplicate_mask,
)
from starsift.llm.suffix_index import SuffixSampler, SuffixIndex
from starsift.llm.tables import (
    join_on_key,
    materialise,
    pinned,
    row_key,
    shuffled_join,
    unique_column_name,
    text_or_empty,
)
from starsift.operators.rows import union_all
from starsift.scratch import scratch_path

_SEGMENT_SCHEMA = "key binary, start int, end int, core binary, lead int, flanks binary"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_HASH_BASE = 0x9E3779B97F4A7C15


def find_repeats(
    docs: DataFrame,
    min_length: int = 400,
    n_batches: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace the ``repeated_spans`` and ``kept_bytes`` columns for each text.

    A UTF-8 byte is repeated if it is part of a ``min_length``-byte substring that also occurs at
    another offset or in another text. All occurrences are marked, including the first. Spans are
    the maximal runs of repeated bytes, sorted and end-exclusive. Null text is treated as empty.
    Every row is a separate document regardless of its id, so duplicate rows match each other.

    Texts are indexed in ``n_batches`` batches, which reduces the size of the largest shuffle
    without changing the result. Use :func:`index_texts` and :func:`mark_repeats` to persist an
    index and extend it incrementally.
    """
    spans = _spans_in_new_index(docs, min_length, n_batches, id_column, text)
    return _attach_spans(docs, spans, id_column, text)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    n_batches: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_repeats` removed from each text.

    A character that is partly covered by a span is removed entirely. Null texts stay null, and a
    fully repeated text becomes empty. No rows are dropped and no other columns change.
    """
    spans_column = unique_column_name(docs, "spans")
    spans = _spans_in_new_index(docs, min_length, n_batches, id_column, text)
    with_spans = join_on_key(
        docs, row_key(id_column, text), spans.toDF("key", spans_column)
    )

    def deduplicate_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [raw.decode(errors="ignore") for raw in _remove_spans(batch)], pa.string()
        )

    deduplicated = map_column(
        with_spans,
        F.struct(text_or_empty(text), spans_column),
        deduplicate_batch,
        "string",
    )
    return with_spans.withColumn(
        text, F.when(F.col(text).isNotNull(), deduplicated)
    ).drop(spans_column)


def index_texts(
    index: SuffixIndex, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> None:
    """Add a new batch of documents to an index."""
    index.add(_keyed_texts(docs, id_column, text))


def mark_repeats(
    index: SuffixIndex, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Like :func:`find_repeats`, but reuse ``index``. ``docs`` must be the union of its batches."""
    spans = _repeated_spans(
        _keyed_texts(docs, id_column, text), index.matches(), index.sampling
    )
    return _attach_spans(docs, spans, id_column, text)


def _keyed_texts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    return docs.select(row_key(id_column, text), text_or_empty(text)).toDF(
        "key", "text"
    )


def _attach_spans(
    docs: DataFrame, spans: DataFrame, id_column: str, text: str
) -> DataFrame:
    with_spans = join_on_key(
        docs, row_key(id_column, text), spans.toDF("key", "repeated_spans")
    )
    with_spans = with_spans.withColumn(
        "repeated_spans", F.coalesce("repeated_spans", F.array())
    )
    inputs = F.struct(text_or_empty(text), "repeated_spans")
    kept_bytes = map_column(
        with_spans,
        inputs,
        lambda batch: pa.array(_remove_spans(batch), pa.binary()),
        "binary",
    )
    return with_spans.withColumn("kept_bytes", kept_bytes)


@pinned
def _spans_in_new_index(
    docs: DataFrame, min_length: int, n_batches: int, id_column: str, text: str
) -> DataFrame:
    matches = _matches_in_new_index(docs, min_length, n_batches, id_column, text)
    return _repeated_spans(
        _keyed_texts(docs, id_column, text), matches, SuffixSampler(min_length)
    )


@pinned
def _matches_in_new_index(
    docs: DataFrame, min_length: int, n_batches: int, id_column: str, text: str
) -> DataFrame:
    if n_batches < 1:
        raise ValueError("there must be at least one batch")
    spark = docs.sparkSession
    batch_id = F.pmod(F.xxhash64(id_column), F.lit(n_batches))
    index = SuffixIndex(spark, scratch_path(spark, "suffix-index"), min_length)
    for i in range(n_batches):
        index_texts(index, docs.filter(batch_id == i), id_column, text)
    return index.matches()


@pinned
def _repeated_spans(
    texts: DataFrame, matches: DataFrame, sampling: SuffixSampler
) -> DataFrame:
    """Return the merged ``spans`` for each ``key`` that has at least one repeated span."""
    span_columns = ("key", "start", "end")
    span_dfs = [matches.filter(F.col("lead").isNull()).select(*span_columns)]
    positions = F.collect_set(F.struct("start", "end", "lead")).alias("places")
    candidates = matches.filter(F.col("lead").isNotNull()).groupBy("key").agg(positions)
    extract = partial(_extract_segments, head_bytes=sampling.head_bytes)
    segments = materialise(
        map_batches(shuffled_join(texts, candidates, "key"), extract, _SEGMENT_SCHEMA),
        "pieces",
    )
    widths = sorted({sampling.reach, sampling.stride, 1}, reverse=True)
    for width, next_width in zip(widths, [*widths[1:], 1], strict=True):
        sorted_segments = segments.repartitionByRange(
            "core", "key", "start"
        ).sortWithinPartitions("core")
        compare = partial(_compare_neighbours, sampling.length, width, next_width)
        compared = materialise(
            map_batches(sorted_segments, compare, _SEGMENT_SCHEMA), "compared"
        )
        span_dfs.append(compared.filter(F.col("core").isNull()).select(*span_columns))
        segments = compared.filter(F.col("core").isNotNull())
    # The remaining segments are single windows, and each batch emitted at most one per core.
    core_count = F.count("*").over(Window.partitionBy("core"))
    span_dfs.append(
        segments.withColumn("n_alike", core_count)
        .filter("n_alike > 1")
        .select(*span_columns)
    )
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    by_text = union_all(span_dfs).groupBy("key").agg(spans)
    return by_text.withColumn(
        "spans", map_column(by_text, F.col("spans"), _merge_spans, _SPANS_SCHEMA)
    )


def _extract_segments(texts: pa.RecordBatch, head_bytes: int) -> tuple:
    data, offsets = flatten_bytes(texts["text"])
    raw = data.tobytes()
    text_idx = np.asarray(texts["places"].value_parent_indices())
    starts, ends, leads = map(np.asarray, texts["places"].flatten().flatten())
    positions = (
        offsets[text_idx] + np.stack([starts, starts + leads, ends])
    ).T.tolist()
    cores = [
        xxhash.xxh3_128_digest(raw[core_start : core_start + head_bytes])
        for _, core_start, _ in positions
    ]
    flanks = [
        raw[start:core_start] + raw[core_start + head_bytes : end]
        for start, core_start, end in positions
    ]
    return texts["key"].take(text_idx), starts, ends, cores, leads, flanks


def _compare_neighbours(
    length: int, width: int, narrower: int, pieces: pa.RecordBatch
) -> list:
    """Return the spans repeated within a batch sorted by core, as rows with a null core.

    The first and last runs may cross batch boundaries, so their segments are also deduplicated,
    split to width ``narrower`` and emitted for the next pass.
    """
    cores = pieces["core"]
    run_ids = sizes_to_offsets(pc.not_equal(cores[1:], cores[:-1]))
    data, offsets = flatten_bytes(pieces["flanks"])
    segment_idx, shift = enumerate_segments(np.diff(offsets) - width + 2)
    alignment = (
        run_ids[segment_idx] * width + np.asarray(pieces["lead"])[segment_idx] - shift
    )
    window_hashes = _rolling_hashes(data, offsets[segment_idx] + shift, width - 1)
    duplicate_idx = np.flatnonzero(
        duplicate_mask(mix64(window_hashes) + alignment.astype(np.uint64))
    )
    is_span_start = (np.diff(duplicate_idx, prepend=-2) > 1) | (
        shift[duplicate_idx] == 0
    )
    first_idx = duplicate_idx[is_span_start]
    last_idx = duplicate_idx[np.roll(is_span_start, -1)]
    segment_starts = np.asarray(pieces["start"])[segment_idx[first_idx]]
    spans = {
        "key": pieces["key"].take(segment_idx[first_idx]),
        "start": pa.array(segment_starts + shift[first_idx], pa.int32()),
        "end": pa.array(segment_starts + shift[last_idx] + length, pa.int32()),
    }
    boundary_rows = pieces.filter((run_ids == 0) | (run_ids == run_ids[-1])).to_pylist()
    distinct_rows = {
        (row["core"], row["lead"], row["flanks"]): row for row in boundary_rows
    }
    split_rows = [
        part
        for row in distinct_rows.values()
        for part in _split_segment(row, width, narrower)
    ]
    next_segments = pa.Table.from_pylist(split_rows, pieces.schema)
    combined = pa.concat_tables(
        [next_segments, pa.table(spans)], promote_options="default"
    )
    return [column.combine_chunks() for column in combined.columns]


def _rolling_hashes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of the ``size`` bytes at each start offset."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(data) + 1, base, np.uint64))

    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_HASHES[data] * powers(_HASH_BASE)[:-1], out=prefix_sums[1:])
    return (prefix_sums[starts + size] - prefix_sums[starts]) * powers(
        pow(_HASH_BASE, -1, 2**64)
    )[starts]


def _split_segment(segment: dict, width: int, narrower: int) -> Iterator[dict]:
    """Split a segment of up to ``width`` windows into segments of up to ``narrower`` windows.

    ``narrower`` must divide ``width``. Windows are grouped by how many bytes they have to the left
    of the core. Those with ``offset`` to ``offset + narrower - 1`` such bytes form one segment,
    whose core is extended by the bytes they all share.
    """
    lead, flanks = segment["lead"], segment["flanks"]
    min_lead = lead + width - 1 - len(flanks)
    for offset in range(min_lead - min_lead % narrower, lead + 1, narrower):
        trim_left = max(lead - (offset + narrower - 1), 0)
        trim_right = max(offset - min_lead, 0)
        core_start = lead - offset
        core_end = lead - offset + width - narrower
        yield {
            "key": segment["key"],
            "start": segment["start"] + trim_left,
            "end": segment["end"] - trim_right,
            "core": xxhash.xxh3_128_digest(
                segment["core"] + flanks[core_start:core_end], offset
            ),
            "lead": core_start - trim_left,
            "flanks": flanks[trim_left:core_start]
            + flanks[core_end : len(flanks) - trim_right],
        }


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each sorted list."""
    list_idx = np.asarray(lists.value_parent_indices())
    starts, ends = (
        list_idx << 32 | np.asarray(field) for field in lists.flatten().flatten()
    )
    max_ends = np.maximum.accumulate(ends)
    is_span_start = starts > np.append(-1, max_ends[:-1])
    bounds = [
        starts[is_span_start].astype(np.int32),
        max_ends[np.roll(is_span_start, -1)].astype(np.int32),
    ]
    offsets = np.searchsorted(
        list_idx[is_span_start], np.arange(len(lists) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def _remove_spans(texts_and_spans: pa.Array) -> list[bytes]:
    texts, span_lists = texts_and_spans.flatten()
    kept_bytes = []
    for raw, spans in zip(
        texts.cast(pa.binary()).to_pylist(), span_lists.to_pylist(), strict=True
    ):
        bounds = [
            0,
            *(bound for span in spans or () for bound in span.values()),
            len(raw),
        ]
        kept_bytes.append(b"".join(raw[start:end] for start, end in batched(bounds, 2)))
    return kept_bytes
