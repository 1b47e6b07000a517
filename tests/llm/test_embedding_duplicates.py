"""Tests that lattice LSH finds the same near-duplicate pairs as brute-force comparison."""

import math

import numpy as np

from starsift.llm.embedding_duplicates import embedding_duplicates
from starsift.llm.lattice import ROOTS, LatticeTables, nearest_points
from tests.llm.corpus import min_connected_ids, with_clashing_columns
from tests.support import assert_same_rows, make_df

EMBEDDINGS = "vec_id bigint, embedding array<double>, label int"


def brute_force_links(rows, min_cosine=0.93):
    groups, edges = {}, []
    for index, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            groups.setdefault((label, len(values)), {})[index] = values / math.hypot(
                *values
            )
    for group in groups.values():
        indices = np.array(list(group))
        vectors = np.array(list(group.values()))
        edges += indices[
            np.argwhere(np.triu(vectors @ vectors.T >= min_cosine, 1))
        ].tolist()
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    results = zip(ids, degrees, min_connected_ids(ids, edges), strict=True)
    return [
        (vec_id, degree, min_id, vec_id == min_id) for vec_id, degree, min_id in results
    ]


def _rotate_to_cosine(unit_vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to ``unit_vectors``."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _random_unit_vectors(count, rng):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_neighbor_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    isolated = _random_unit_vectors(60, rng)
    center = _random_unit_vectors(1, rng)
    chain = [_random_unit_vectors(1, rng)]
    for _ in range(10):
        chain.append(_rotate_to_cosine(chain[-1], 0.96, rng))
    vectors = [
        isolated,
        _rotate_to_cosine(isolated[:20], 0.97, rng) * 1e200,
        _rotate_to_cosine(isolated[20:40], 0.9299, rng),
        _rotate_to_cosine(center.repeat(320, axis=0), 0.995, rng),
        _rotate_to_cosine(center.repeat(150, axis=0), 0.96, rng),
        center.repeat(30, axis=0),
        *chain,
    ]
    rows = [(vec_id, row.tolist(), 1) for vec_id, row in enumerate(np.vstack(vectors))]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
    ]
    rows += [(1000 + index, vector, 1) for index, vector in enumerate(edge_cases * 2)]
    rows += [(2000, rows[0][1], 2), (2001, rows[0][1], None), (2002, rows[0][1], None)]
    rows += [
        rows[50],
        (None, rows[51][1], 1),
        (None, None, None),
        (2003, [2.0, 4.1], 1),
    ]
    result = embedding_duplicates(
        with_clashing_columns(make_df(spark, EMBEDDINGS, rows))
    )
    assert_same_rows(result.collect(), brute_force_links(rows))


def test_empty_input_returns_no_duplicates(spark):
    assert (
        embedding_duplicates(make_df(spark, EMBEDDINGS, []), label=None).collect() == []
    )


def test_recall_at_threshold_holds_across_dataset_sizes():
    rng = np.random.default_rng(1)
    vectors = _random_unit_vectors(1000, rng)
    neighbors = _rotate_to_cosine(vectors, 0.93, rng)
    for n_vectors in (10, 10**5, 10**9):
        tables = LatticeTables(0.93, 0.99, n_vectors)
        cells = zip(tables.cells(vectors), tables.cells(neighbors), strict=True)
        assert np.mean([np.isin(left, right).any() for left, right in cells]) >= 0.98


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(2).normal(0, 3, (500, 8))
    nearest = nearest_points(points)
    assert len(ROOTS) == 240 and not (nearest.sum(axis=1) % 2).any()
    assert ((points - nearest) @ ROOTS.T <= 1).all()
