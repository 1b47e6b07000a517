"""Byte-level BPE encoding and decoding, without replaying the merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible:
encoding their concatenated bytes yields the same two tokens. The encoder therefore scans left to
right, tries the longest token first, and backtracks when no compatible token follows. Dead-end
positions are never revisited, so the running time is linear in the text length.

The search is vectorised across the short pieces of a batch. Encoding and decoding both process
each row independently, so neither requires a shuffle.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping
from functools import cache, cached_property
from itertools import chain, islice, product
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    map_column,
    segment_sums,
)
from starsift.llm.tables import text_or_empty

# Pre-tokenization pattern for GPT-2 style vocabularies. Each match (piece) is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MEMO_ENTRIES = 400_000
_MEMO_PAIRS = 2_097_143
_SHORT_BYTES = 128
_MATCH_BATCH_SIZE = 1 << 20
_NONE = -1


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add the token ids of each full text as ``output``, replacing any column of that name.

    Null or empty text produces no tokens, and special tokens are encoded as ordinary text.
    All rows are preserved, including duplicates.
    """
    ids = map_column(docs, text_or_empty(text), tokenizer.encode, "array<int>")
    return docs.withColumn(output, ids)


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids", output: str = "decoded"
) -> DataFrame:
    """Add the decoded bytes of each id list as ``output``, replacing any column of that name.

    The result is binary because a list may end in the middle of a character. It is null if the
    list is null or contains a null or out-of-vocabulary id.
    """
    decoded = map_column(df, F.col(ids), tokenizer.decode, "binary")
    return df.withColumn(output, decoded)


class Tokenizer:
    """A backtracking BPE tokenizer for a vocabulary whose token ids are merge ranks.

    Tokens are stored as Latin-1 strings (one character per byte) because the automaton matches text.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.binary()
        )
        self._sizes = np.asarray(
            pc.binary_length(self._spellings).fill_null(0), np.int64
        )
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        mergeable = {token: rank for token, rank in ranks.items() if len(token) == 1}
        for token in sorted(ranks, key=ranks.get):
            self._learn_merge(token, ranks[token], mergeable)
        self._whole_only = np.array(
            [ranks[token] for token in ranks.keys() - mergeable], int
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._next_shorter = np.full(len(self._sizes), _NONE)
        for token, rank in mergeable.items():
            if len(token) > 2:
                self._automaton.add_word(token.decode("latin-1"), rank)
            for end in range(1, len(token)):
                self._next_shorter[rank] = mergeable.get(
                    token[:end], self._next_shorter[rank]
                )
        self._automaton.make_automaton()
        # One- and two-byte tokens match almost everywhere, so lookup tables are cheaper for them.
        prefixes = map(bytes, product(range(256), repeat=2))
        self._by_two_bytes = np.array(
            [mergeable.get(pair, ranks[pair[:1]]) for pair in prefixes]
        )
        self._by_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._known_words: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of non-null texts to token ids, encoding each distinct word once."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._word_bounds(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self._known_words.get, unique_words)), pa.binary())
        uncached = np.asarray(encoded.is_null())
        encoded = pc.replace_with_mask(
            encoded, uncached, self._encode_words(unique_words[uncached])
        )
        packed_ids, packed_offsets = flatten_bytes(encoded.take(words.indices))
        ids = packed_ids.view(np.int32)
        id_offsets = (
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // ids.itemsize
        )
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of id lists to bytes, returning null for lists that cannot be decoded."""
        ids = np.asarray(id_lists.flatten().fill_null(-1))
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        list_offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0))
        data, token_offsets = flatten_bytes(tokens.fill_null(b""))
        is_valid = pc.and_(
            id_lists.is_valid(), segment_sums(tokens.is_null(), list_offsets) == 0
        )
        return pc.if_else(
            is_valid, unflatten_bytes(data, token_offsets[list_offsets]), None
        )

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets where the pattern always splits, regardless of the wider context.

        The default pattern splits before any space adjacent to a visible ASCII character. For
        custom patterns, only the text boundaries are returned.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            visible = (data > 0x20) & (data < 0x7F)
            is_boundary[1:-2] = (data[1:-1] == 0x20) & (visible[:-2] | visible[2:])
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        """Encode each word to token ids packed as bytes, caching the results for short words."""
        word_pieces = [
            self._pattern.findall(word.decode(errors="replace")) for word in words
        ]
        pieces = pa.array(list(chain.from_iterable(word_pieces)), pa.binary())
        data, offsets = flatten_bytes(pieces)
        starts = offsets[:-1]
        ends = offsets[1:]
        longest = self._longest_matches(data, offsets)
        # Each output token is stored at the index of its last byte.
        path = np.full(len(data), _NONE)
        # A token that no merge produces is still used when it matches an entire piece.
        full_match = pc.index_in(pieces, self._spellings.take(self._whole_only))
        path[ends[np.asarray(full_match.is_valid())] - 1] = self._whole_only[
            full_match.drop_null()
        ]
        sizes = np.where(full_match.is_null(), ends - starts, 0)
        is_short = (sizes > 0) & (sizes <= _SHORT_BYTES)
        is_long = sizes > _SHORT_BYTES
        self._backtrack_together(longest, path, starts[is_short], ends[is_short])
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            path[start:end] = self._backtrack(longest[start:end].tolist())
        ids = path[path != _NONE].astype(np.int32)
        id_offsets = sizes_to_offsets(path != _NONE)[
            offsets[sizes_to_offsets(list(map(len, word_pieces)))]
        ]
        packed = unflatten_bytes(ids.view(np.uint8), id_offsets * ids.itemsize)

        if len(self._known_words) >= _MEMO_ENTRIES:
            self._known_words.clear()
        new_entries = zip(words, packed.to_numpy(zero_copy_only=False), strict=True)
        self._known_words.update(
            entry for entry in new_entries if len(entry[0]) <= _SHORT_BYTES
        )
        return packed

    def _longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte and does not cross a piece boundary."""
        piece_starts = np.repeat(offsets[:-1], np.diff(offsets))
        best = np.append(self._by_byte[data], 0)
        inner = np.flatnonzero(piece_starts[1:] == piece_starts[:-1])
        best[inner] = self._by_two_bytes.reshape(256, 256)[data[inner], data[inner + 1]]
        text = data.tobytes().decode("latin-1")
        matches = chain.from_iterable(
            self._automaton.iter(text) if self._automaton else ()
        )
        while len(
            batch := np.fromiter(islice(matches, 2 * _MATCH_BATCH_SIZE), np.int64)
        ):
            last_indices, tokens = batch[::2], batch[1::2]
            sizes = self._sizes[tokens]
            starts = last_indices + 1 - sizes
            np.maximum.at(
                best,
                starts,
                np.where(starts >= piece_starts[last_indices], sizes << 32 | tokens, 0),
            )
        return best & 0xFFFFFFFF

    def _backtrack(self, longest: list[int]) -> list[int]:
        """Find the token path for one piece, given the longest token starting at each byte."""
        token_size = self._sizes.item
        next_shorter = self._next_shorter.item
        is_compatible = cache(self._stay_apart)
        path = [_NONE] * len(longest)
        dead_ends = bytearray(len(longest))
        start, token = 0, longest[0]
        while True:
            end = start + token_size(token)
            if not dead_ends[end - 1] and (
                not start or is_compatible(path[start - 1], token)
            ):
                path[end - 1] = token
                if end == len(longest):
                    return path
                start, token = end, longest[end]
            elif (token := next_shorter(token)) == _NONE:
                token, path[start - 1], dead_ends[start - 1] = (
                    path[start - 1],
                    _NONE,
                    True,
                )
                start -= token_size(token)

    def _backtrack_together(
        self,
        longest: np.ndarray,
        path: np.ndarray,
        piece_start: np.ndarray,
        piece_end: np.ndarray,
    ) -> None:
        """Fill ``path`` in place using :meth:`_backtrack`'s search, vectorised across pieces."""
        dead_ends = np.zeros(len(path), bool)
        start, token = piece_start, longest[piece_start]
        while len(start):
            end = start + self._sizes[token]
            shorter = self._next_shorter[token]
            previous = path[start - 1]
            accept = ~dead_ends[end - 1]
            to_check = np.flatnonzero(accept & (start > piece_start))
            accept[to_check] = self._compatible(previous[to_check], token[to_check])
            backtrack = ~accept & (shorter == _NONE)
            path[end[accept] - 1] = token[accept]
            path[start[backtrack] - 1], dead_ends[start[backtrack] - 1] = _NONE, True
            token = np.select([accept, backtrack], [longest[end], previous], shorter)
            start = np.select(
                [accept, backtrack], [end, start - self._sizes[previous]], start
            )
            active = np.flatnonzero(start < piece_end)
            piece_start = piece_start[active]
            piece_end = piece_end[active]
            start = start[active]
            token = token[active]

    @cached_property
    def _known_pairs(self) -> np.ndarray:
        """Fixed-size compatibility cache. Each entry packs an id pair, with the result in bit 0."""
        return np.full(_MEMO_PAIRS, _NONE)

    def _compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids * len(self._sizes) + right_ids
        entries = self._known_pairs[pairs % _MEMO_PAIRS]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
        results = [
            self._stay_apart(*divmod(pair, len(self._sizes)))
            for pair in new_pairs.tolist()
        ]
        self._known_pairs[new_pairs % _MEMO_PAIRS] = new_entries = (
            new_pairs << 1 | np.array(results, bool)
        )
        entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, checking that none across it is earlier."""
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _learn_merge(
        self, token: bytes, rank: int, mergeable: dict[bytes, int]
    ) -> None:
        """Record the pair of earlier tokens that merges into ``token``, if one exists."""
        for split_at in range(1, len(token)):
            pair = mergeable.get(token[:split_at]), mergeable.get(token[split_at:])
            if None not in pair and self._stay_apart(*pair):
                self._halves[rank], self._merges[pair], mergeable[token] = (
                    pair,
                    rank,
                    rank,
                )
                return
