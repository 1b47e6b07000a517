"""All-pairs comparison within arbitrarily large groups, using size-limited blocks.

Each item has a numeric ``id`` and a binary ``payload``, which is joined in only for the final
shuffle. Tasks never materialize the pairs they compare: they return one number per item in a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.arrays import sizes_to_offsets, map_batches
from starsift.llm.tables import materialise, shuffled_join
from starsift.operators.components import connected_components
from starsift.operators.joins import HotKeys, Lookup, lookup_join
from starsift.session import rows_per_task

# Takes an item's index and candidate indices within a block, and returns a mask of the matches.
MatchFn = Callable[[int, np.ndarray], np.ndarray]
MatcherFactory = Callable[[np.ndarray], MatchFn]

# An item's side in a block. BOTH items are compared with each other; LEFT items with RIGHT items.
BOTH, LEFT, RIGHT = 0, 1, 2

_MIN_BLOCK_BYTES = 128 * 1024
_MAX_BLOCK_BYTES = 2 * 1024 * 1024
_ITEM_OVERHEAD_BYTES = 512
_MIN_BLOCK_ITEMS = 16
_N_PIVOTS = 6
_BATCHES_PER_CONTRACTION = 100


def split_buckets_by_size(
    bucketed: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split members (``group``, ``id``) into buckets of at most ``limit`` items and larger ones.

    ``bucketed`` (bucket, id) is read three times, so it should be materialized.
    """
    members = bucketed.select(F.col("bucket").alias("group"), "id")
    sizes = materialise(
        members.groupBy("group").count().filter(F.col("count") > limit), "large-buckets"
    )
    large_buckets = Lookup(sizes.select("group"), "group")
    hot_keys = HotKeys(sizes, "group", weight="count")
    large_bucket_members = materialise(
        large_buckets.join(members, "left_semi", hot_keys), "in-large-buckets"
    )
    return large_buckets.join(members, "left_anti", hot_keys), large_bucket_members


def link_small_groups(
    members: DataFrame, payloads: DataFrame, make_matcher: MatcherFactory
) -> DataFrame:
    """Return links (``id``, ``root``) connecting all matching members of groups known to be small.

    Payloads are not fetched for singleton groups, and identical groups are compared only once.
    """
    size = F.count("*").over(Window.partitionBy("group"))
    non_singletons = members.withColumn("size", size).filter(F.col("size") > 1)
    id_lists = non_singletons.groupBy("group").agg(
        F.sort_array(F.collect_set("id")).alias("ids")
    )
    assignments = (
        id_lists.select("ids")
        .distinct()
        .select(
            F.xxhash64("ids").alias("group"),
            F.explode("ids").alias("id"),
            F.lit(0).alias("block"),
            F.lit(BOTH).alias("side"),
        )
    )
    return _roots_to_links(_find_roots(assignments, payloads, make_matcher))


def link_groups(
    members: DataFrame, payloads: DataFrame, make_matcher: MatcherFactory
) -> DataFrame:
    """Return links (``id``, ``root``) connecting all matching ``members`` (group, id, bytes).

    Each large group is hash-partitioned into blocks, with a few members replicated to every block
    as pivots. Members connected to the most common root pivot need not be compared with each other,
    so a large cluster of near-duplicates takes linear work. Only the remaining members are then
    compared with the whole group.
    """
    capacity = block_capacity(members)
    pivot_samples = (
        F.min_by("id", F.xxhash64("id", F.lit(seed))) for seed in range(_N_PIVOTS)
    )
    groups = members.groupBy("group").agg(
        _required_block_count(F.lit(True), capacity).alias("n_blocks"),
        F.array_distinct(F.array(*pivot_samples)).alias("pivots"),
    )
    large_groups = materialise(groups.filter(F.col("n_blocks") > 1), "large-groups")
    block = F.pmod(F.xxhash64("id"), F.coalesce("n_blocks", F.lit(1)))
    non_pivots = (
        lookup_join(members, large_groups, "group", "left")
        .filter(F.col("pivots").isNull() | ~F.array_contains("pivots", F.col("id")))
        .select("group", "id", block.alias("block"), F.lit(RIGHT).alias("side"))
    )
    pivots = large_groups.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    pivots = pivots.select("group", F.explode("pivots"), "block", F.lit(LEFT))
    roots = materialise(
        _find_roots(non_pivots.union(pivots), payloads, make_matcher), "roots"
    )
    if large_groups.isEmpty():
        return _roots_to_links(roots)

    large_group_roots = lookup_join(roots, large_groups.select("group"), "group")
    main_roots = large_group_roots.groupBy("group", "root").count().groupBy("group")
    main_roots = materialise(
        main_roots.agg(F.max_by("root", F.struct("count", "root")).alias("main")),
        "main",
    )
    member_status = (
        lookup_join(roots, main_roots, "group")
        .groupBy("group", "id", "bytes")
        .agg(F.bool_or(F.col("root") == F.col("main")).alias("settled"))
    )
    assignments = pair_blocks(materialise(member_status, "standing"), capacity)
    return _roots_to_links(
        roots.union(_find_roots(assignments, payloads, make_matcher))
    )


def find_components(links: DataFrame) -> DataFrame:
    """Return each linked ``id`` with its ``group``, the smallest id in its connected component.

    Each task first contracts its links locally, which avoids most of the distributed iterations.
    The links are materialized beforehand so that a retried task produces the same star graphs.
    """
    stored_links = materialise(links, "links")
    n_tasks = 1 + stored_links.count() // rows_per_task(links.sparkSession)
    contracted = stored_links.coalesce(n_tasks).mapInArrow(
        _contract_links, "id long, root long"
    )
    return connected_components(contracted, "id", "root").toDF("id", "group")


def block_capacity(members: DataFrame) -> int:
    """Return the block size: bytes of ``members`` per shuffle partition, clamped to fixed limits."""
    total_bytes = (
        members.agg(F.sum(F.col("bytes") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    partition_bytes = total_bytes // int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(max(partition_bytes, _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES)


def pair_blocks(members: DataFrame, capacity: int) -> DataFrame:
    """Assign ``members`` to blocks so that each pair within a group is compared exactly once.

    Pairs where both members are ``settled`` are skipped.
    """
    settled = F.col("settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    block_counts = members.groupBy("group").agg(
        _required_block_count(~settled, capacity).alias("n_open"),
        _required_block_count(settled, capacity).alias("n_settled"),
    )
    id_hash = F.xxhash64("id")
    own_block = F.when(settled, n_open + F.pmod(id_hash, n_settled)).otherwise(
        F.pmod(id_hash, n_open)
    )
    paired_blocks = F.sequence(
        F.lit(0), n_open + F.when(settled, 0).otherwise(n_settled) - 1
    )
    replicated = lookup_join(members, block_counts.filter(n_open > 0), "group").select(
        "group", "id", own_block.alias("own"), F.explode(paired_blocks).alias("other")
    )
    side = (
        F.when(F.expr("own < other"), LEFT)
        .when(F.expr("own > other"), RIGHT)
        .otherwise(BOTH)
    )
    block = F.struct(F.least("own", "other"), F.greatest("own", "other"))
    return replicated.select("group", "id", block.alias("block"), side.alias("side"))


def map_blocks(
    assignments: DataFrame,
    payloads: DataFrame,
    func: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Run ``func(sides, ids, payloads)`` on each block of ``assignments`` (group, id, block, side).

    ``func`` receives items sorted by side and id, and returns one integer each for ``output_col``.
    """

    def process_batch(batch: pa.RecordBatch) -> tuple:
        sizes = np.asarray(batch["items"].value_lengths())
        fields = batch["items"].flatten().flatten()
        columns = [field.to_numpy(zero_copy_only=False) for field in fields]
        blocks = (np.split(column, sizes_to_offsets(sizes)[1:-1]) for column in columns)
        values = np.concatenate(list(map(func, *blocks)))
        _, ids, item_payloads = columns
        return (
            np.repeat(np.asarray(batch["group"]), sizes),
            ids,
            list(map(len, item_payloads)),
            values,
        )

    items = F.sort_array(F.collect_list(F.struct("side", "id", "payload")))
    with_payloads = shuffled_join(assignments, payloads.select("id", "payload"), "id")
    with_payloads = with_payloads.repartition("group", "block")
    blocks = (
        with_payloads.groupBy("group", "block").agg(items.alias("items")).drop("block")
    )
    return map_batches(
        blocks, process_batch, f"group long, id long, bytes long, {output_col} long"
    )


def _required_block_count(condition: Column, capacity: int) -> Column:
    item_bytes = F.least(
        F.col("bytes") + _ITEM_OVERHEAD_BYTES, F.lit(capacity // _MIN_BLOCK_ITEMS)
    )
    return F.ceil(F.sum(F.when(condition, item_bytes).otherwise(0)) / capacity)


def _find_roots(
    assignments: DataFrame, payloads: DataFrame, make_matcher: MatcherFactory
) -> DataFrame:
    def find_block_roots(
        _: np.ndarray, ids: np.ndarray, item_payloads: np.ndarray
    ) -> np.ndarray:
        return ids[_flood_fill(len(ids), make_matcher(item_payloads))]

    return map_blocks(assignments, payloads, find_block_roots, "root")


def _roots_to_links(roots: DataFrame) -> DataFrame:
    return roots.filter(F.col("id") != F.col("root")).select("id", "root")


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        ids, endpoints = np.unique(
            np.stack(pa.Table.from_batches(chunk).columns), return_inverse=True
        )
        roots = np.arange(len(ids))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"id": ids, "root": ids[roots]})


def _flood_fill(n_items: int, match_fn: MatchFn) -> np.ndarray:
    """Return the lowest index in each item's component. Connected items are not compared again."""
    roots = np.arange(n_items)
    unvisited = np.arange(n_items)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = match_fn(frontier.pop(), unvisited)
            roots[unvisited[is_match]] = root
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots
