"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows and paths shrink geometrically, so even very long paths converge in few iterations.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import lookup_join
from starsift.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node."""
    links = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("child"),
        F.least(src_col, dst_col).alias("parent"),
    )
    for contract in cycle([_link_to_grandparents, _link_to_min_parent]):
        links = materialize(links.distinct(), "links")
        if _is_star_forest(links):
            break
        links = contract(links)
    roots = links.select("parent", "parent").distinct()
    return links.union(roots).toDF("node", "component")


def _link_to_grandparents(links: DataFrame) -> DataFrame:
    """Repoint each link to its parent's smallest parent, if any (the large-star step)."""
    grandparents = _min_parents(links).withColumnRenamed("child", "parent")
    return lookup_join(links, grandparents, "parent", "left").select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    )


def _link_to_min_parent(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent (the small-star step)."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return lookup_join(links, _min_parents(links), "child").select(
        child.alias("child"), F.col("lowest").alias("parent")
    )


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node appears in exactly one link."""
    nodes = links.select(F.posexplode(F.array("child", "parent")).alias("end", "node"))
    unconverged = F.bool_or(F.col("end") == 0) & (F.count("*") > 1)
    return (
        nodes.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
