"""Near-duplicate embedding detection using lattice LSH, verified by cosine similarity.

Identical vectors are deduplicated first. Only ids are shuffled into lattice cells, and vectors are
joined back for the few cells with multiple members. The verified links define the connected
components. Since no link crosses components, each vector's links are then counted exactly within
its component. The list of pairs is never materialised.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import unflatten_bytes, flatten_bytes, map_batches, map_column
from starsift.llm.blocks import (
    BOTH,
    LEFT,
    RIGHT,
    MatchFn,
    block_capacity,
    find_components,
    link_groups,
    link_small_groups,
    map_blocks,
    pair_blocks,
    split_buckets_by_size,
)
from starsift.llm.lattice import LatticeTables
from starsift.llm.tables import materialise, pinned, salted_join
from starsift.operators.joins import HotKeys, lookup_join

_MAX_SMALL_GROUP_SIZE = 200
_ROW_BATCH_SIZE = 512
_DOUBLE_BYTES = 8


@pinned
def embedding_duplicates(
    embeddings: DataFrame,
    /,
    min_cosine: float = 0.93,
    recall: float = 0.995,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each row.

    Two rows are linked if they have the same ``label`` (when given) and vector dimension, and their
    double-precision cosine similarity is at least ``min_cosine``. A pair exactly at the threshold
    is found with probability ``recall``, closer pairs with higher probability, and there are no
    false positives. ``component_id`` is the smallest id in the connected component, and rows with
    that id are kept.

    Rows with a null label, or whose vector is null, empty, zero or has a null or non-finite element,
    are never linked. Duplicate rows are linked to each other. A component's id is null only if all
    of its ids are null. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    values = F.col(vector).cast("array<double>")
    scope = F.col(label) if label else F.lit(0)
    digest = F.struct(
        F.xxhash64(scope, values), F.xxhash64(F.size(values), values, scope)
    )
    rows = embeddings.select(
        F.col(id_column).alias("own"),
        F.when(scope.isNotNull() & _is_finite_nonzero(values), digest).alias("digest"),
        F.xxhash64(scope).alias("scope"),
        values.alias("values"),
    )
    vectors = _distinct_vectors(rows)
    tables = LatticeTables(min_cosine, recall, vectors.count())
    components = find_components(_verified_links(vectors, tables, min_cosine))
    members = materialise(components.join(vectors, "id"), "linked-vectors")
    min_ids = members.groupBy("group").agg(F.min("first").alias("lowest"))
    counts = _count_links(members, min_cosine)
    linked = salted_join(counts, min_ids, "group", hot=HotKeys(members, "group"))
    vector_results = vectors.join(linked, "id", "left").select(
        "digest",
        (F.col("n_rows") - 1 + F.zeroifnull("n_links")).alias("n_links"),
        F.coalesce("lowest", "first").alias("first"),
    )
    component_id = F.coalesce("first", "own")
    return salted_join(
        rows, vector_results.filter("n_links > 0"), "digest", "left"
    ).select(
        F.col("own").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("own").eqNullSafe(component_id).alias("kept"),
    )


def _is_finite_nonzero(values: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the predicate null.
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(values, lambda x: x != 0)


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate and number vectors. ``payload`` packs the row count and unit vector as doubles."""
    vectors = (
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest", "scope", "values")
        .agg(F.min("own").alias("first"), F.count("*").alias("n_rows"))
    )
    count_and_values = F.array_prepend("values", F.col("n_rows").cast("double"))
    vectors = vectors.withColumns(
        {
            "payload": map_column(vectors, count_and_values, _normalise, "binary"),
            "bytes": F.size(count_and_values) * _DOUBLE_BYTES,
            "id": F.monotonically_increasing_id(),
        }
    )
    return materialise(vectors.drop("values"), "vectors")


def _verified_links(
    vectors: DataFrame, tables: LatticeTables, min_cosine: float
) -> DataFrame:
    assign_cells = partial(_assign_cells, tables=tables)
    assignments = map_batches(
        vectors.select("id", "scope", "payload"), assign_cells, "id long, bucket long"
    )
    assignments = materialise(assignments, "cells")
    small_cells, large_cells = split_buckets_by_size(assignments, _MAX_SMALL_GROUP_SIZE)
    matcher = partial(_cosine_matcher, min_cosine=min_cosine)
    links = link_small_groups(small_cells, vectors, matcher)
    if large_cells.isEmpty():
        return links
    large_cell_members = materialise(
        large_cells.join(vectors, "id").select("group", "id", "bytes"), "crowded-cells"
    )
    return links.union(link_groups(large_cell_members, vectors, matcher))


def _count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """Count, for each component member, the linked rows that have a different vector.

    Vectors within half the threshold angle of their component's centroid are all linked to each
    other. They are counted without pairwise comparison, so a dense cluster takes linear time.
    """
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    with_centroids = lookup_join(
        members, _component_centroids(members), "group", "left"
    )
    cosine = map_column(
        with_centroids, F.struct("payload", "centre"), _cosines_to_centroid, "double"
    )
    is_core = (cosine >= half_angle_cosine).alias("settled")
    flagged_members = materialise(
        with_centroids.select("group", "id", "bytes", "n_rows", is_core), "standing"
    )
    core = flagged_members.filter("settled")
    core_sizes = core.groupBy("group").agg(F.sum("n_rows").alias("n_core"))
    core_link_counts = lookup_join(core, core_sizes, "group").selectExpr(
        "group", "id", "n_core - n_rows"
    )
    count_matches = partial(_count_block_matches, min_cosine=min_cosine)
    block_assignments = pair_blocks(flagged_members, block_capacity(flagged_members))
    counts = (
        map_blocks(block_assignments, members, count_matches, "n_links")
        .drop("bytes")
        .union(core_link_counts)
    )
    return counts.groupBy("group", "id").agg(F.sum("n_links").alias("n_links"))


def _component_centroids(members: DataFrame) -> DataFrame:
    """Return the unnormalised centroid (sum of unit vectors) of each large component."""
    large_groups = (
        members.groupBy("group")
        .count()
        .filter(F.col("count") > _MAX_SMALL_GROUP_SIZE)
        .drop("count")
    )
    large_group_members = lookup_join(
        members.select("group", "payload"), large_groups, "group"
    )
    unit_vectors = map_column(
        large_group_members, F.col("payload"), _unit_vectors_as_lists, "array<double>"
    )
    elements = large_group_members.withColumn("unit", unit_vectors).select(
        "group", F.posexplode("unit")
    )
    sums = elements.groupBy("group", "pos").agg(F.sum("col").alias("total"))
    centroid = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    return sums.groupBy("group").agg(centroid.alias("centre"))


def _normalise(counted_vectors: pa.Array) -> pa.Array:
    sizes = np.asarray(counted_vectors.value_lengths())
    starts = np.cumsum(sizes) - sizes
    values = np.array(counted_vectors.flatten())
    n_rows, values[starts] = values[starts], 0
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(np.square(values), starts)), sizes)
    values[starts] = n_rows
    return unflatten_bytes(
        values.view(np.uint8), np.append(starts, len(values)) * _DOUBLE_BYTES
    )


def _unpack_payloads(payloads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.frombuffer(b"".join(payloads)).reshape(len(payloads), -1)
    return matrix[:, 0], matrix[:, 1:]


def _unit_vectors_as_lists(payloads: pa.Array) -> pa.Array:
    unit_vectors = [np.frombuffer(payload)[1:] for payload in payloads.to_pylist()]
    return pa.array(unit_vectors, pa.list_(pa.float64()))


def _cosines_to_centroid(pairs: pa.Array) -> pa.Array:
    payloads, centroids = (
        field.to_numpy(zero_copy_only=False) for field in pairs.flatten()
    )
    cosines = np.zeros(len(pairs))
    for index, centroid in enumerate(centroids):
        if centroid is not None and centroid.any():
            cosines[index] = (
                np.frombuffer(payloads[index])[1:] @ centroid / np.linalg.norm(centroid)
            )
    return pa.array(cosines)


def _assign_cells(vectors: pa.RecordBatch, tables: LatticeTables) -> tuple:
    payloads = vectors["payload"].to_numpy(zero_copy_only=False)
    sizes = np.diff(flatten_bytes(vectors["payload"])[1])
    ids, cells = [], []
    for size in np.unique(sizes):
        size_mask = sizes == size
        cell_hashes = tables.cells(_unpack_payloads(payloads[size_mask])[1]).view(
            np.int64
        )
        ids.append(
            np.repeat(np.asarray(vectors["id"])[size_mask], cell_hashes.shape[1])
        )
        cells.append(
            (cell_hashes ^ np.asarray(vectors["scope"])[size_mask, None]).ravel()
        )
    return np.concatenate(ids), np.concatenate(cells)


def _cosine_matcher(payloads: np.ndarray, min_cosine: float) -> MatchFn:
    _, unit_vectors = _unpack_payloads(payloads)
    return (
        lambda index, candidates: (unit_vectors @ unit_vectors[index])[candidates]
        >= min_cosine
    )


def _count_block_matches(
    sides: np.ndarray, ids: np.ndarray, payloads: np.ndarray, min_cosine: float
) -> np.ndarray:
    n_rows, unit_vectors = _unpack_payloads(payloads)
    left = np.flatnonzero(sides != RIGHT)
    right = np.flatnonzero(sides != LEFT)
    counts = np.zeros(len(ids))
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        batch = left[start : start + _ROW_BATCH_SIZE]
        linked = unit_vectors[batch] @ unit_vectors[right].T >= min_cosine
        if sides[0] == BOTH:
            linked &= batch[:, None] < right
        counts[batch] += linked @ n_rows[right]
        counts[right] += n_rows[batch] @ linked
    return counts.astype(np.int64)
