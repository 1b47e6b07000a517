"""Iterative value propagation on a bipartite graph, such as authors and products."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import SALT, HotKeys
from starsift.operators.sizing import fits_broadcast
from starsift.scratch import cached, materialize
from starsift.session import SHUFFLE_PARTITIONS, rows_per_task, using_settings

_ITERATIONS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class BipartiteSide:
    """One side of a bipartite graph: its ``node`` column and update rule.

    ``aggregates`` are computed over a node's edges, where ``value`` holds the neighbour's value.
    One of the aggregates must itself be aliased to ``value``.
    """

    node: str
    aggregates: Sequence[Column]


def run_alternating_updates(
    edges: DataFrame,
    first: BipartiteSide,
    second: BipartiteSide,
    start: Column,
    iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Update ``first`` and then ``second``, ``iterations`` times, and return both node tables.

    ``start`` is the aggregate that initialises the values of ``second``. ``edges`` should be
    materialized. It is shuffled at most once per side, with hot nodes salted. After that, only
    node values are shuffled.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    second_nodes = edges.groupBy(second.node).agg(start.alias("value"))
    with (
        using_settings(
            edges.sparkSession,
            {SHUFFLE_PARTITIONS: str(_estimate_num_partitions(edges))},
        ),
        _node_value_joiner(edges, first.node) as join_first_values,
        _node_value_joiner(edges, second.node) as join_second_values,
    ):
        for remaining in reversed(range(iterations)):
            first_nodes = (
                join_second_values(second_nodes)
                .groupBy(first.node)
                .agg(*first.aggregates)
            )
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                first_nodes = materialize(first_nodes, "node-values")
            second_nodes = (
                join_first_values(first_nodes)
                .groupBy(second.node)
                .agg(*second.aggregates)
            )
    return first_nodes, second_nodes


def _estimate_num_partitions(edges: DataFrame) -> int:
    """Return the partition count the edges need, rounded up to a multiple of the core count.

    Spark never coalesces cached partitions, and every update writes a shuffle block for each pair
    of partitions, so the overhead of extra partitions quickly exceeds the cost of the edges.
    """
    spark = edges.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(edges.count() / (cores * rows_per_task(spark))), 1)


@contextmanager
def _node_value_joiner(
    edges: DataFrame, node: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the ``value`` of each node on one side to that node's edges."""
    if fits_broadcast(edges):
        # There are no more nodes than edges, so the node values can be broadcast too.
        yield lambda nodes: edges.join(F.broadcast(nodes.select(node, "value")), node)
        return
    hot_keys = HotKeys(edges, node)
    # Without salting, the aggregated values are already co-partitioned with their edges.
    is_skewed = hot_keys.has_any(node)
    join_keys, keyed_edges = (
        ([node, SALT], hot_keys.split(edges, node)) if is_skewed else ([node], edges)
    )

    def prepare_values(nodes: DataFrame) -> DataFrame:
        node_values = nodes.select(node, "value")
        return hot_keys.replicate(node_values, node) if is_skewed else node_values

    with cached(
        keyed_edges.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as sorted_edges:
        # Spark only uses a cache's partitioning and sort order once the cache is populated.
        sorted_edges.count()
        yield lambda nodes: sorted_edges.join(
            prepare_values(nodes).hint("merge"), join_keys
        )
