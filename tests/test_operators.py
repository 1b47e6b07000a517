"""Tests for the generic operators against brute-force references and under data skew."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.operators import joins
from starsift.operators.components import connected_components
from starsift.operators.joins import (
    SALT,
    HotKeys,
    expanding_join,
    lookup_join,
    vocabulary_join,
)
from starsift.operators.ranking import top_k_per_group, with_exclusive_prefix_sum
from starsift.operators.rings import find_rings
from starsift.operators.rows import count_items, last_per_key
from starsift.session import BROADCAST_BYTES, ROWS_PER_TASK, using_settings
from tests.event_log import logged
from tests.support import make_df, get_executed_plan, collect_sorted_rows

POSTS_SCHEMA = "user_id string, business_id string, date date, stars int"
DAY = date(2016, 1, 1)


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third share one key, a third have null keys, the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(3000, numPartitions=10).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    lookup = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (4, "c"), (None, "d")]
    )
    joined = lookup_join(skewed, lookup, "key", how)
    assert SALT in get_executed_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_salting_evenly_splits_only_hot_keys(spark, skewed):
    with using_settings(spark, {ROWS_PER_TASK: "200"}):
        hot_keys = HotKeys(skewed, "key")
        assert hot_keys.has_any("key")
    group_sizes = hot_keys.split(skewed, "key").groupBy("key", SALT).count()
    assert group_sizes.agg(F.max("count")).first()[0] == 200
    replica_counts = (
        hot_keys.replicate(make_df(spark, "key bigint", [(0,), (4,)]), "key")
        .groupBy("key")
        .count()
    )
    assert collect_sorted_rows(replica_counts) == [(0, 5), (4, 1)]


def test_salting_splits_any_number_of_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "KEY_CLASSES", 4)
    df = spark.range(10_000, numPartitions=10).select((F.col("id") % 50).alias("key"))
    with using_settings(spark, {ROWS_PER_TASK: "20"}):
        group_sizes = HotKeys(df, "key").split(df, "key").groupBy("key", SALT).count()
    assert group_sizes.agg(F.max("count")).first()[0] == 20


def test_small_file_with_many_rows_is_not_broadcast(spark, tmp_path):
    spark.range(3_000_000).select(F.lit(7).alias("key")).write.parquet(
        path := str(tmp_path / "t")
    )
    assert not joins.Lookup(spark.read.parquet(path), "key").is_broadcast


def test_expanding_join_partitions_by_output_size(spark, skewed):
    right = skewed.filter("id < 300").withColumnRenamed("id", "other")
    with using_settings(spark, {ROWS_PER_TASK: "5000"}):
        joined = expanding_join(skewed, right, "key")
    assert collect_sorted_rows(joined) == collect_sorted_rows(skewed.join(right, "key"))
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 30_000
    )


def test_small_lookup_is_broadcast_unless_disabled(spark, skewed):
    lookup = make_df(spark, "key bigint", [(0,)])
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not joins.Lookup(lookup, "key").is_broadcast
        with using_settings(spark, {BROADCAST_BYTES: "1000"}):
            plan = get_executed_plan(lookup_join(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_vocabulary_joins_common_words_separately(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(joins, "COMMON_WORD_SHARE", 0.01)
    frequency = F.when(F.col("id") < 5, 1000).otherwise(1).alias("frequency")
    vocabulary = spark.range(2000).select(F.col("id").alias("key"), frequency)
    with using_settings(spark, {BROADCAST_BYTES: "5000"}):
        joined = vocabulary_join(skewed, vocabulary, "key", "frequency", how)
    assert "Union" in get_executed_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(vocabulary, "key", how)
    )


def test_top_k_applies_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_k_per_group(skewed, ["key"], ["id"], 100))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_prefix_sum_carries_across_partitions_of_large_group(skewed, as_if_huge):
    running_totals, expected = Counter(), []
    for key, amount in sorted(skewed.collect(), key=lambda row: -row.id):
        expected.append((amount, running_totals[key]))
        running_totals[key] += amount
    prefix_sums = with_exclusive_prefix_sum(
        skewed, "key", [F.desc("id")], F.col("id"), "before"
    )
    assert collect_sorted_rows(prefix_sums.select("id", "before")) == sorted(expected)


def test_last_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, "old", 1),
        ("a", 2, None, 0),
        ("b", None, "dump", 1),
        ("b", 0, "feed", None),
    ]
    latest = last_per_key(
        make_df(spark, "id string, at int, text string, n int", rows), ["id"], ["at"]
    )
    assert collect_sorted_rows(latest) == [("a", 2, None, 0), ("b", 0, "feed", None)]


def test_items_are_counted_within_each_row(spark):
    rng = random.Random(5)
    arrays = [None, [], *(rng.choices("abc", k=rng.randint(1, 9)) for _ in range(50))]
    df = make_df(spark, "id int, items array<string>", enumerate(arrays))
    item_counts = count_items(df, F.col("items"), item="item", count="n").drop("items")
    assert collect_sorted_rows(item_counts) == sorted(
        (row_id, *pair)
        for row_id, items in enumerate(arrays)
        for pair in Counter(items).items()
    )


def brute_force_components(neighbours):
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(700, 900)),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    neighbours = defaultdict(list)
    for src, dst in edges:
        if src != dst:
            neighbours[src].append(dst)
            neighbours[dst].append(src)
    edges_df = make_df(spark, "a int, b int", [*edges, (5000, 5000), (5001, None)])
    assert dict(
        connected_components(edges_df, "a", "b").collect()
    ) == brute_force_components(neighbours)


def brute_force_rings(posts):
    shared_businesses = defaultdict(set)
    for (user_a, *event_a), (user_b, *event_b) in combinations(sorted(set(posts)), 2):
        if event_a == event_b:
            shared_businesses[user_a, user_b].add(event_a[0])
    neighbours = defaultdict(list)
    for (user_a, user_b), businesses in shared_businesses.items():
        if len(businesses) > 1:
            neighbours[user_a].append(user_b)
            neighbours[user_b].append(user_a)
    ring_by_user = brute_force_components(neighbours)
    sizes = Counter(ring_by_user.values())
    return sorted(
        (u, ring, sizes[ring], len(neighbours[u])) for u, ring in ring_by_user.items()
    )


def test_rings_match_brute_force_on_sparse_and_dense_graphs(spark):
    rng, posts = random.Random(8), []
    for group in range(30):
        n_users, n_businesses = rng.randint(2, 25), rng.randint(1, 6)
        posts += [
            (
                f"{group}-{int(n_users * rng.random() ** 2)}",
                f"{group}-{int(n_businesses * rng.random() ** 2)}",
                DAY + timedelta(rng.randrange(2)),
                rng.choice([1, 5]),
            )
            for _ in range(rng.randint(5, 70))
        ]
    null_date_posts = [(user, business, None, 5) for user in "xy" for business in "pq"]
    rings = find_rings(make_df(spark, POSTS_SCHEMA, posts + null_date_posts))
    assert collect_sorted_rows(rings) == brute_force_rings(posts)


def test_find_rings_avoids_pair_explosion_on_large_groups(spark):
    """Enumerating the user pairs in either group would produce over a billion rows."""
    size = 50_000
    posts = [
        (f"bot{n:05}", business, DAY, 5) for n in range(size) for business in "abc"
    ]
    posts += [(f"bot{n:05}", f"side job {n // 2}", DAY, 5) for n in range(size)]
    posts += [
        (f"guest{n}", business, DAY, 5)
        for n in range(size)
        for business in ("a", f"own{n}")
    ]
    rings = find_rings(make_df(spark, POSTS_SCHEMA, posts))
    summary = rings.groupBy("ring_id", "ring_size", "n_links").count()
    assert collect_sorted_rows(summary) == [("bot00000", size, size - 1, size)]


@pytest.mark.parametrize("size", [950, 50_000])
def test_find_rings_counts_partial_overlaps_without_enumerating_links(spark, size):
    """Each user rates 6 of 30 businesses, so the larger ring has 850 million links.

    In the smaller ring, about half of the cliques are small enough to enumerate.
    """
    rng = random.Random(3)
    samples = [rng.sample(range(30), 6) for _ in range(size)]
    posts = [
        (f"{n:05}", str(business), DAY, 5)
        for n, sample in enumerate(samples)
        for business in sample
    ]
    with logged(spark) as run:
        rings = collect_sorted_rows(find_rings(make_df(spark, POSTS_SCHEMA, posts)))
    assert run.most_rows_written_by_a_task() < 1_000_000
    assert not any(task["Task Metrics"]["Disk Bytes Spilled"] for task in run.tasks)
    masks = np.array(
        [sum(1 << business for business in sample) for sample in samples], np.uint32
    )
    n_links = [int((np.bitwise_count(masks & mask) > 1).sum()) - 1 for mask in masks]
    assert rings == [
        (f"{n:05}", "00000", size, count) for n, count in enumerate(n_links)
    ]
