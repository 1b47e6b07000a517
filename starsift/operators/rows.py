"""Row-level helpers for deduplicating by key, counting array items and evaluating columns once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``, which must be unique within a key."""
    return _pick_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` with nulls first."""
    return _pick_per_key(df, keys, order_by, F.max_by)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, chosen deterministically by its non-key values."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(F.max(values).alias("_winner"))
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[str, Column], Column],
) -> DataFrame:
    # Unlike a window, an aggregate shuffles only one candidate per key from each task.
    # Aggregate each column separately so that Spark can prune the unused ones.
    sort_key = F.struct(*order_by)
    agg_exprs = (
        agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def count_items(df: DataFrame, items: Column, item: str, count: str) -> DataFrame:
    """Explode an array into one row per distinct ``item``, with its ``count`` in that array.

    The array is sorted and run-length encoded within each row, so no aggregation is needed.
    """

    def get_item(index: Column) -> Column:
        return F.get("_items", index)

    indices = F.sequence(F.lit(0), F.size("_items"))
    run_boundaries = F.filter(
        indices, lambda i: ~get_item(i - 1).eqNullSafe(get_item(i))
    )
    runs = with_column_evaluated_once(df, "_items", F.sort_array(items)).withColumn(
        "_edges", run_boundaries
    )
    runs = runs.select("*", F.posexplode("_edges").alias("_run", "_end"))
    run_start = F.get("_edges", F.col("_run") - 1)
    return runs.filter(F.col("_run") > 0).select(
        *df.columns,
        get_item(run_start).alias(item),
        (F.col("_end") - run_start).cast("bigint").alias(count),
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Spark inlines a projected expression into every downstream filter that references it. Generator
    output is not inlined, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, tables)
