"""Tests for splitting buckets by size, with and without broadcast, and comparing their members."""

import pytest

from starsift.llm.blocks import link_small_groups, split_buckets_by_size
from tests.support import make_df, collect_sorted_rows

BUCKETED_SCHEMA = "bucket bigint, id bigint"


@pytest.mark.parametrize("huge", [False, True])
def test_splits_all_rows_into_small_and_large_buckets(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    sizes = {1: 1, 2: 3, 3: 4, 4: 70}
    rows = [(bucket, item) for bucket, size in sizes.items() for item in range(size)]
    small, large = split_buckets_by_size(
        make_df(spark, BUCKETED_SCHEMA, rows).repartition(3), limit=3
    )
    assert (collect_sorted_rows(small), collect_sorted_rows(large)) == (
        rows[:4],
        rows[4:],
    )


def test_deduplicates_groups_and_skips_singletons(spark):
    def make_equality_matcher(payloads):
        assert len(payloads) > 1
        return lambda index, candidates: payloads[candidates] == payloads[index]

    groups = {10: [1, 2, 3], 11: [3, 2, 1], 12: [4], 13: [3, 5]}
    member_rows = [(group, item) for group, items in groups.items() for item in items]
    members = make_df(spark, "group bigint, id bigint", member_rows)
    payload_rows = enumerate([b"a", b"a", b"b", b"a", b"b"], start=1)
    payloads = make_df(spark, "id bigint, payload binary", payload_rows)
    assert collect_sorted_rows(
        link_small_groups(members, payloads, make_equality_matcher)
    ) == [(2, 1), (5, 3)]
