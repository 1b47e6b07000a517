"""Tests that packing assigns each token once, with little padding and minimal sequence lengths."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starsift.llm.packing import (
    DEFAULT_COSTS,
    best_fit,
    build_sequences,
    pack_documents,
)
from tests.event_log import logged
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, collect_sorted_rows

LENGTHS = "doc_id bigint, n_tokens bigint"


def assert_well_packed(placements, lengths) -> float:
    """Assert that segments are contiguous and capacities are minimal, and return the fill ratio."""
    sequences = defaultdict(list)
    for row in placements:
        if row.n_tokens:
            sequences[row.sequence_id].append(row)
    for segments in sequences.values():
        filled = 0
        for segment in sorted(segments, key=lambda row: row.offset):
            assert segment.offset == filled
            filled += segment.n_tokens
        assert {segment.capacity for segment in segments} == {
            min(n for n in lengths if n >= filled)
        }
    total_capacity = sum(segments[0].capacity for segments in sequences.values())
    return sum(row.n_tokens for row in placements) / total_capacity


def test_packs_every_token_once_with_little_padding(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(6, 1)) + 1) for doc_id in range(2000)]
    rows += [(-1, None), (-2, 0), (-3, -7), (None, 9), (-4, 8192), (-5, 100_000)]
    rows += [(-6, 70)] * 1000
    docs = with_clashing_columns(make_df(spark, LENGTHS, rows))
    packed = pack_documents(docs, pool_size=500)
    placements = packed.collect()
    assert assert_well_packed(placements, DEFAULT_COSTS) > 0.98
    expected = [
        (doc_id, start, min(max(n_tokens or 0, 0) - start, 8192))
        for doc_id, n_tokens in rows
        for start in range(0, max(n_tokens or 0, 1), 8192)
    ]
    assert Counter(row[:3] for row in placements) == Counter(expected)
    assert {row.doc_id for row in placements if row.sequence_id is None} == {-1, -2, -3}
    assert collect_sorted_rows(
        pack_documents(docs.repartition(5), pool_size=500)
    ) == collect_sorted_rows(packed)


def test_duplicate_rows_do_not_cause_task_skew(spark):
    docs = spark.range(40_000).selectExpr("7L AS doc_id", "70 AS n_tokens")
    with logged(spark) as run:
        placements = pack_documents(docs, pool_size=500).collect()
    assert (
        len(placements) == 40_000
        and assert_well_packed(placements, DEFAULT_COSTS) > 0.95
    )
    assert run.most_rows_written_by_a_task() < 40_000 / 3


def test_best_fit_fills_tightest_gap_and_shrinks_last_sequence():
    sequences, offsets, capacities = best_fit([7, 6, 3, 3, 2], {4: 5.0, 10: 10.0})
    assert (sequences, offsets, capacities) == (
        [0, 1, 0, 1, 2],
        [0, 0, 7, 6, 0],
        [10, 10, 4],
    )


def test_best_fit_selects_capacity_with_lowest_total_cost():
    assert best_fit([4] * 4, {4: 4.0, 8: 9.0})[2] == [4] * 4
    assert best_fit([5] * 3, {8: 8.0, 16: 17.0})[2] == [16]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        (1, list(range(1, 20))),
        (2, [50, 51]),
        (2, [50, 51]),
        (None, [60]),
        (3, []),
        (4, None),
    ]
    docs = make_df(spark, "doc_id bigint, token_ids array<int>", rows)
    placements = pack_documents(
        docs.withColumn("n_tokens", F.size("token_ids")), {4: 5.0, 8: 8.0}
    )
    chunks = []
    for row in build_sequences(placements, docs, pad_id=0).collect():
        assert len(row.input_ids) == row.capacity
        chunks += [
            row.input_ids[segment.offset :][: segment.n_tokens]
            for segment in row.segments
        ]
    assert sum(sorted(chunks), []) == [*range(1, 20), 50, 51, 50, 51, 60]


def test_handles_empty_input_and_zero_token_documents(spark):
    assert pack_documents(make_df(spark, LENGTHS, [])).collect() == []
    assert collect_sorted_rows(pack_documents(make_df(spark, LENGTHS, [(1, 0)]))) == [
        (1, 0, 0, None, None, None)
    ]
