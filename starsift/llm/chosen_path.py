"""Candidate generation for a set similarity join, using a forest of chosen-path trees.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each set is reduced to its MinHash tokens. A tree node samples 1/threshold token positions on
average and routes each of its sets to one child per position, keyed by the set's token there. Two
sets at the threshold thus share one child per level in expectation; dissimilar sets soon diverge.

Small nodes are compared exhaustively, and large ones are split again. Splitting cannot break up a
cluster of near-duplicates, so sets similar to a large node's pivot are linked to the pivot and
removed from the node.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import enumerate_segments, flatten_bytes, map_batches, mix64
from starsift.llm.blocks import MatchFn, link_small_groups, split_buckets_by_size
from starsift.llm.tables import materialise, shuffled_join
from starsift.operators.joins import HotKeys, lookup_join
from starsift.operators.rows import union_all
from starsift.operators.sizing import broadcast_if_small

N_TOKENS = 128

# A set's path depends only on its own tokens, so several levels can share one shuffle.
_LEVELS_PER_PASS = 5
_PLANNED_PASSES = 2
_ELEMENT_BATCH_SIZE = 2048
_MULTIPLIERS = (
    mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
)


def minhash_sketch(elements: np.ndarray) -> bytes:
    """Compute the MinHash sketch of hashed elements, keeping 16 bits per permutation."""
    min_hashes = np.full(N_TOKENS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = elements[start : start + _ELEMENT_BATCH_SIZE].astype(np.uint32) | 1
        np.minimum(min_hashes, (_MULTIPLIERS * batch).min(axis=1), out=min_hashes)
    return (min_hashes >> 1).astype(np.uint16).tobytes()


def candidate_links(sets: DataFrame, forest: Forest, leaf_size: int) -> DataFrame:
    """Return links (``id``, ``root``) connecting potentially similar ``sets`` (id, sketch).

    ``leaf_size`` is the maximum size of a node that is compared exhaustively.
    """
    sets = sets.select("id", "sketch")
    assignments = materialise(
        map_batches(sets, forest.plant, "id long, bucket long"), "nodes"
    )
    leaves, links = [], []
    while True:
        small_nodes, large_nodes = split_buckets_by_size(assignments, leaf_size)
        leaves.append(small_nodes)
        if large_nodes.isEmpty():
            break
        members = _join_pivot_sketches(large_nodes, sets)
        reassigned = materialise(
            map_batches(members, forest.split, "id long, bucket long, root long"),
            "nodes",
        )
        links.append(reassigned.filter(F.col("root").isNotNull()).drop("bucket"))
        assignments = reassigned.filter(F.col("root").isNull()).drop("root")
    leaf_links = link_small_groups(
        union_all(leaves), sets.toDF("id", "payload"), forest.matcher
    )
    return union_all([leaf_links, *links])


def _join_pivot_sketches(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each member of a large node to its own sketch and that of the node's random pivot."""
    pivot_ids = members.groupBy("group").agg(
        F.min_by("id", F.xxhash64("group", "id")).alias("id")
    )
    pivots = broadcast_if_small(materialise(pivot_ids, "pivots")).join(sets, "id")
    pivots = pivots.toDF("pivot", "group", "pivot_sketch")
    member_sketches = shuffled_join(members, sets, "id")
    return lookup_join(member_sketches, pivots, "group", hot=HotKeys(members, "group"))


class Forest:
    """A chosen-path forest sized to find a pair at ``threshold`` with probability ``recall``.

    The sizing assumes that the pair reaches a leaf within ten levels. Recall is higher for more
    similar pairs.
    """

    def __init__(self, threshold: float, recall: float):
        self.threshold = threshold
        # Split the false-negative budget evenly between the trees and the sketch comparison.
        self.n_trees = _trees_needed(threshold, (1 - recall) / 2)
        self.min_shared_tokens = _min_shared_tokens(threshold, (1 - recall) / 2)

    def plant(self, sets: pa.RecordBatch) -> tuple:
        """Route each set from the root of every tree through the first levels."""
        row_indices, trees = enumerate_segments(np.full(sets.num_rows, self.n_trees))
        roots = mix64(trees.astype(np.uint64) + 1)
        row_indices, nodes = self._descend(
            _token_matrix(sets["sketch"]), row_indices, roots
        )
        return sets["id"].take(row_indices), nodes

    def split(self, members: pa.RecordBatch) -> tuple:
        """Link members of large nodes to their pivot if similar, and route the rest further down."""
        tokens = _token_matrix(members["sketch"])
        n_shared = (tokens == _token_matrix(members["pivot_sketch"])).sum(axis=1)
        is_match = n_shared >= self.min_shared_tokens
        matched = np.flatnonzero(is_match)
        unmatched = np.flatnonzero(~is_match)
        parents = np.asarray(members["group"]).view(np.uint64)
        row_indices, nodes = self._descend(tokens, unmatched, parents[unmatched])
        return (
            members["id"].take(np.concatenate([matched, row_indices])),
            pa.concat_arrays([pa.nulls(len(matched), pa.int64()), pa.array(nodes)]),
            pa.concat_arrays(
                [members["pivot"].take(matched), pa.nulls(len(nodes), pa.int64())]
            ),
        )

    def matcher(self, sketches: np.ndarray) -> MatchFn:
        """Return a function that compares the sketches within one leaf node."""
        tokens = np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, N_TOKENS)
        min_shared = self.min_shared_tokens
        return (
            lambda index, candidates: (tokens[candidates] == tokens[index]).sum(axis=1)
            >= min_shared
        )

    def _descend(
        self, tokens: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(_LEVELS_PER_PASS):
            n_children = (1 / self.threshold + (nodes >> 11) / 2**53).astype(np.int64)
            parents, child_indices = enumerate_segments(n_children)
            row_indices = row_indices[parents]
            hashes = mix64(nodes[parents] + child_indices.astype(np.uint64))
            nodes = mix64(hashes + tokens[row_indices, hashes % N_TOKENS])
        return row_indices, nodes.view(np.int64)


def _trees_needed(threshold: float, miss_rate: float) -> int:
    """Derive the tree count from the extinction probability of a threshold pair's shared paths."""
    extra_child_prob, n_children = math.modf(1 / threshold)
    extinction_prob = 0.0
    for _ in range(_PLANNED_PASSES * _LEVELS_PER_PASS):
        child_miss_prob = 1 - threshold * (1 - extinction_prob)
        extinction_prob = child_miss_prob**n_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    return math.ceil(math.log(miss_rate, extinction_prob)) if extinction_prob else 1


def _min_shared_tokens(threshold: float, miss_rate: float) -> int:
    """Return the highest shared-token cutoff missing at most ``miss_rate`` of threshold pairs."""
    binomial_pmf = (
        math.comb(N_TOKENS, n_shared)
        * threshold**n_shared
        * (1 - threshold) ** (N_TOKENS - n_shared)
        for n_shared in range(N_TOKENS)
    )
    return sum(
        cumulative_prob <= miss_rate for cumulative_prob in accumulate(binomial_pmf)
    )


def _token_matrix(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].view(np.uint16).reshape(-1, N_TOKENS)
