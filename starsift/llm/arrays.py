"""Arrow and NumPy helpers that run inside Spark tasks on size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty batch of ``df``; it returns any number of rows as columns."""
    _limit_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_column(
    df: DataFrame, column: Column, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Return a column expression for ``df`` that applies ``func`` to ``column`` as an Arrow UDF.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for each reference.
    """
    _limit_batch_size(df.sparkSession)

    def process_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    return F.arrow_udf(process_batch, data_type).asNondeterministic()(column)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the batch size unless already configured, as intermediate arrays are many times larger."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray | pa.Array) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def segment_sums(values: np.ndarray | pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def enumerate_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position in that segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a duplicated value."""
    order = np.argsort(values)
    sorted_values = values[order]
    ties = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return 64-bit word hashes and each text's offsets into them."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    is_word = np.asarray(pc.binary_length(words)) > 0
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    n_words = segment_sums(is_word, sizes_to_offsets(tokens.value_lengths()))
    return hashes[np.asarray(encoded.indices)[is_word]], sizes_to_offsets(n_words)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash per n-gram, indexed by its first word's position."""
    ngrams = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngrams = mix64(ngrams + hashes[offset : offset + len(ngrams)])
    return ngrams
