"""A vectorized equivalent of MLlib's ``HashingTF``.

``HashingTF`` hashes every token occurrence separately, which dominates scoring time. This
implementation hashes each distinct token once per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

_MLLIB_SEED = 42


def hashed_counts(tokens: Column | str, n_buckets: int) -> Column:
    """Return a sparse vector of token counts per hash bucket. Tokens must not be null."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
        return words << bits | words >> (32 - bits)

    def scramble(words: np.ndarray) -> np.ndarray:
        return rotate_left(words * 0xCC9E2D51, 15) * 0x1B873593

    def murmur3(strings: pa.Array) -> np.ndarray:
        buffer = "".join(strings.to_pylist()).encode() + bytes(4)
        words = np.ndarray(len(buffer) - 3, "<u4", buffer, strides=1)
        sizes = np.asarray(pc.binary_length(strings), np.uint32)
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        tail_sizes = sizes % 4
        state = np.full(len(sizes), _MLLIB_SEED, np.uint32)
        active = np.arange(len(sizes))
        for offset in range(0, int(sizes.max(initial=0)) - 3, 4):
            active = active[sizes[active] >= offset + 4]
            mixed = state[active] ^ scramble(words[starts[active] + offset])
            state[active] = rotate_left(mixed, 13) * 5 + 0xE6546B64
        state ^= (
            scramble(words[starts + sizes - tail_sizes] & ((1 << 8 * tail_sizes) - 1))
            ^ sizes
        )
        for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> bits) * factor
        return state.view(np.int32)

    def count_tokens(token_lists: pa.Array) -> pa.Array:
        encoded = token_lists.flatten().dictionary_encode()
        buckets = (murmur3(encoded.dictionary) % n_buckets)[np.asarray(encoded.indices)]
        row_idx = np.asarray(token_lists.value_parent_indices())
        flat_idx, counts = np.unique(row_idx * n_buckets + buckets, return_counts=True)
        offsets = np.searchsorted(flat_idx, np.arange(len(token_lists) + 1) * n_buckets)
        vector_fields = {
            "type": np.zeros(len(token_lists), np.int8),
            "size": np.full(len(token_lists), n_buckets, np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, (flat_idx % n_buckets).astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, counts.astype(np.float64)),
        }
        return pa.StructArray.from_arrays(
            list(vector_fields.values()), list(vector_fields)
        )

    return F.arrow_udf(count_tokens, VectorUDT())(tokens)
