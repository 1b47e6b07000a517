"""Tests that the Chosen Path similarity join finds the same clusters as all-pairs comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.chosen_path import Forest, minhash_sketch
from starsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    keeps_clashing_columns,
    generate_text,
    min_connected_ids,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def brute_force_classes(rows, width, percent):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    results = zip(ids, shingle_sets, min_connected_ids(ids, edges), strict=True)
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in results
    ]


def _make_overlapping_corpus():
    base = generate_text(10, 300)
    template = generate_text(11, 200)
    chain = [generate_text(12, 200)]
    for step in range(12):
        chain.append(edited(chain[-1], 4, 5000 + step))
    distinct_words = [f"w{index}" for index in range(102)]
    texts = [
        *(edited(base, 1, seed) for seed in range(260)),
        *(edited(base, 6 + seed % 5, seed) for seed in range(300, 360)),
        *(edited(template, 3, seed) for seed in range(400, 520)),
        *chain,
        *[generate_text(13, 50)] * 40,
        *(generate_text(seed, 60) for seed in range(100, 140)),
        # Threshold boundary: a set of 100 shingles, plus subsets of 85 and 84.
        *(
            " ".join(words)
            for words in (distinct_words, distinct_words[:87], distinct_words[16:])
        ),
        *[
            "Two Words",
            "two\twords",
            "words two",
            "É",
            "é",
            "",
            "",
            edited(EDGE_CASE_ROWS[-1][1], 9, 1),
        ],
    ]
    return [*enumerate(reversed(texts)), *EDGE_CASE_ROWS, (None, generate_text(13, 50))]


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_clusters_match_brute_force(spark, width, percent):
    rows = _make_overlapping_corpus()
    docs = with_clashing_columns(documents(spark, rows))
    result = cluster_near_duplicates(
        docs, SimilarityConfig(width, percent, leaf_size=60)
    )
    assert_same_rows(result.collect(), brute_force_classes(rows, width, percent))


def test_keeps_one_row_per_cluster(spark, as_if_huge):
    text = generate_text(20, 200)
    rows = [
        (3, text),
        (2, edited(text, 1, 0)),
        (2, edited(text, 1, 0)),
        (None, text),
        (7, None),
    ]
    deduped = drop_near_duplicates(
        with_clashing_columns(documents(spark, [*rows, (8, "")]))
    ).collect()
    assert sorted(row.doc_id for row in deduped) == [
        2,
        7,
        8,
    ] and keeps_clashing_columns(deduped)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_forest_meets_target_recall_at_threshold():
    elements = np.random.default_rng(0).integers(0, 2**64, (2000, 200), np.uint64)
    sketches = [
        minhash_sketch(subset) for row in elements for subset in (row[:180], row[20:])
    ]
    batch = pa.record_batch({"id": range(len(sketches)), "sketch": sketches})
    ids, nodes = Forest(0.8, recall=0.99).plant(batch)
    assignments = set(zip(ids.to_pylist(), nodes, strict=True))
    matched = {
        set_id
        for set_id, node in assignments
        if set_id % 2 and (set_id - 1, node) in assignments
    }
    assert len(matched) >= 0.99 * len(elements)
