"""Detect review rings: accounts that repeatedly give a business the same rating on the same day.

An *event* is a (business, date, rating) tuple. Two users are linked if they share events at two
different businesses, which forms a four-cycle in the bipartite user-event graph. Enumerating user
pairs per event would be quadratic for a popular business. Instead, each four-cycle is found from
its highest-degree node (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985),
so a high-degree event or user is the start of a path rather than its intermediate node. Results
are exact, with no capping or sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.components import connected_components
from starsift.operators.joins import expanding_join, lookup_join
from starsift.operators.ranking import with_exclusive_prefix_sum
from starsift.scratch import cached, materialize
from starsift.session import rows_per_task

_EVENT_KEYS = ("business_id", "date", "stars")

# Number of bits in a Spark bitmap, and the maximum users per cell stored as an array instead.
_BLOCK_SIZE = 32_768
_MAX_SPARSE_SIZE = 32


def find_rings(reviews: DataFrame) -> DataFrame:
    """Return linked users with ``ring_id`` (lowest member ID), ``ring_size`` and ``n_links``."""
    users, visits = _build_visit_graph(reviews)
    memberships = materialize(_find_cliques(visits), "cliques")
    components = connected_components(memberships, "user", "anchor").withColumnRenamed(
        "node", "user"
    )
    indexed_users = with_exclusive_prefix_sum(
        components, "component", ["user"], F.lit(1), "number"
    )
    user_ids = users.select("user_id", F.col("user.node").alias("user"))
    ring_members = materialize(
        indexed_users.join(user_ids, "user").join(
            _hash_clique_memberships(memberships), "user"
        ),
        "ring-members",
    )
    rings = ring_members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"), F.count("*").alias("ring_size")
    )
    with_link_counts = lookup_join(
        ring_members, _count_links(memberships, ring_members), "twins"
    )
    return lookup_join(with_link_counts, rings, "component").select(
        "user_id", "ring_id", "ring_size", "n_links"
    )


def _build_visit_graph(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return candidate users and their visits (edges) to events shared with another user.

    ``user`` and ``event`` are structs of ``degree`` and a unique ``node`` ID, which gives a total
    ordering of all nodes by degree.
    """

    def assign_node_ids(nodes: DataFrame, node_col: str, parity: int) -> DataFrame:
        node_id = (F.monotonically_increasing_id() * 2 + parity).alias("node")
        return materialize(
            nodes.withColumn(node_col, F.struct("degree", node_id)).drop("degree"),
            node_col,
        )

    degree = F.count("*").alias("degree")
    valid_reviews = reviews.dropna(subset=["user_id", *_EVENT_KEYS])
    user_events = valid_reviews.select(
        "user_id", F.struct(*_EVENT_KEYS).alias("occasion")
    ).distinct()
    events = assign_node_ids(
        user_events.groupBy("occasion").agg(degree).filter("degree > 1"), "event", 0
    )
    shared_visits = lookup_join(user_events, events, "occasion")
    shared_visits = materialize(
        shared_visits.select("user_id", "event", "occasion.business_id"), "shared"
    )
    has_multiple_businesses = (F.min("business_id") != F.max("business_id")).alias(
        "roams"
    )
    users = assign_node_ids(
        shared_visits.groupBy("user_id")
        .agg(degree, has_multiple_businesses)
        .filter("roams"),
        "user",
        1,
    )
    visits = lookup_join(shared_visits, users, "user_id").select(
        "user", "event", "business_id"
    )
    return users, materialize(visits, "visits")


def _find_degree_ordered_paths(visits: DataFrame, ends: str, via: str) -> DataFrame:
    """Find two-hop paths between ``ends`` nodes that start at the path's highest-degree node."""
    first_hops = visits.filter(F.col(ends) > F.col(via)).select(
        F.col(via)["node"].alias("via"),
        F.col(ends).alias("start"),
        F.col("business_id").alias("start_business"),
    )
    paths = expanding_join(
        visits.withColumn("via", F.col(via)["node"]), first_hops, "via"
    )
    endpoints = F.struct(
        F.col("start.node").alias("one"), F.col(ends)["node"].alias("other")
    )
    return paths.filter(F.col("start") > F.col(ends)).select(
        endpoints.alias("clique"), "via", "start_business", "business_id"
    )


def _find_cliques(visits: DataFrame) -> DataFrame:
    """Find cliques of mutually linked users, returning one row per ``clique`` and ``user``.

    Every link belongs to at least one clique. ``anchor`` is the clique's lowest user node ID.
    """
    user_pair_cliques = (
        _find_degree_ordered_paths(visits, ends="user", via="event")
        .groupBy("clique")
        .agg((F.min("business_id") != F.max("business_id")).alias("linked"))
        .filter("linked")
        .select(
            "clique",
            F.explode(F.array("clique.one", "clique.other")).alias("user"),
            F.least("clique.one", "clique.other").alias("anchor"),
        )
    )
    event_pair_users = (
        _find_degree_ordered_paths(visits, ends="event", via="user")
        .filter(F.col("start_business") != F.col("business_id"))
        .select("clique", F.col("via").alias("user"))
    )
    event_pair_users = materialize(event_pair_users, "event-pairs")
    event_pair_cliques = (
        event_pair_users.groupBy("clique")
        .agg(F.count("*").alias("size"), F.min("user").alias("anchor"))
        .filter(F.col("size") > 1)
    )
    return lookup_join(
        event_pair_users, event_pair_cliques.drop("size"), "clique"
    ).unionByName(user_pair_cliques)


def _hash_clique_memberships(memberships: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint (``twins``) of each user's set of cliques.

    Users with the same fingerprint have the same number of links.
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "clique")) for seed in (0, 1))
    )
    return memberships.groupBy("user").agg(fingerprint.alias("twins"))


def _count_links(memberships: DataFrame, ring_members: DataFrame) -> DataFrame:
    """Compute ``n_links`` per ``twins`` fingerprint: the number of other users in its cliques.

    A ring's users are indexed consecutively and split into blocks. A *cell* holds a clique's
    members within one block, stored as a bitmap unless it is sparse. A user's links are counted
    from the union of their cells, so the links in a review farm are never enumerated, however
    much its cliques overlap.
    """
    user_index = F.col("number")
    cell = F.struct("clique", F.floor(user_index / _BLOCK_SIZE).alias("block")).alias(
        "cell"
    )
    indexed_memberships = lookup_join(
        memberships, ring_members.select("user", "number"), "user"
    )
    cells = indexed_memberships.groupBy(cell).agg(
        F.collect_list(user_index % _BLOCK_SIZE).alias("bits")
    )
    cells = materialize(cells, "cells")
    is_sparse = F.size("bits") <= _MAX_SPARSE_SIZE
    bitmaps = cells.filter(~is_sparse).select("cell", F.explode("bits").alias("bit"))
    bitmaps = bitmaps.groupBy("cell").agg(F.bitmap_construct_agg("bit").alias("bitmap"))

    representatives = ring_members.groupBy("twins").agg(F.min("user").alias("user"))
    fingerprint_cliques = materialize(
        lookup_join(memberships, representatives, "user").select("twins", "clique"),
        "delegates",
    )
    clique_cells = cells.select(
        "cell", "cell.*", F.when(is_sparse, F.col("bits")).alias("bits")
    )
    matched_cells = materialize(
        expanding_join(fingerprint_cliques, clique_cells, "clique").drop("clique"),
        "cells-met",
    )
    user_counts = (
        _count_unions(matched_cells, bitmaps)
        .groupBy("twins")
        .agg(F.sum("n_met").alias("n_met"))
    )
    return user_counts.select("twins", (F.col("n_met") - 1).alias("n_links"))


def _count_unions(matched_cells: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Count distinct users (``n_met``) across the cells of each ``twins`` fingerprint and block."""
    spark = matched_cells.sparkSession
    group_cols = ["twins", "block"]
    sparse_bits = matched_cells.select(*group_cols, F.explode("bits").alias("bit"))
    sparse_bits = sparse_bits.groupBy(group_cols).agg(
        F.collect_set("bit").alias("bits")
    )
    cells = matched_cells.filter(F.col("bits").isNull()).unionByName(
        sparse_bits, allowMissingColumns=True
    )
    n_partitions = (
        spark.sparkContext.defaultParallelism
        + matched_cells.count() // rows_per_task(spark)
    )

    def is_unset(bit: Column) -> Column:
        byte = F.col("bitmap").substr(F.shiftright(bit.cast("int"), 3) + 1, F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 0

    n_users = F.bitmap_count("bitmap") + F.size(
        F.filter(F.coalesce("bits", F.array()), is_unset)
    )
    # Sort while rows are narrow, so broadcast bitmaps are merged without another shuffle or sort.
    # Spark would move the sort after the join, but it reuses the order of a populated cache.
    with cached(
        cells.repartition(n_partitions, *group_cols).sortWithinPartitions(*group_cols)
    ) as sorted_cells:
        sorted_cells.count()
        unions = (
            lookup_join(sorted_cells, bitmaps, "cell", "left")
            .groupBy(group_cols)
            .agg(
                F.bitmap_or_agg("bitmap").alias("bitmap"),
                F.first("bits", True).alias("bits"),
            )
        )
        return materialize(unions.select("twins", n_users.alias("n_met")), "unions")
