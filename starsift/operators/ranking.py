"""Rankings and running totals that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.scratch import materialize


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, sorted by ``order_by``, with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark keeps only each task's top ``k`` before the shuffle, so even a
    very large group shuffles just a few candidates per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_exclusive_prefix_sum(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``amount`` over the preceding rows of the same key.

    Rows are split into equal-sized range partitions, so a large group spans many of them. Prefix
    sums are computed within each partition, then offset by the group's total in earlier partitions.
    """
    range_partitioned = df.withColumn("_amount", amount).repartitionByRange(
        key, *order_by
    )
    # Range boundaries are sampled, so materialize to give both consumers the same partition IDs.
    with_partition_id = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )

    def sum_preceding(*group_cols: str, by: Sequence[Column | str]) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(*by)
        return F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1))

    # At most one row per partition, since only its first group can start in an earlier one.
    offsets = (
        with_partition_id.groupBy(key, "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            F.struct(key, "_slice").alias("_place"),
            sum_preceding(key, by=["_slice"]).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_sum = sum_preceding(key, "_slice", by=order_by)
    return with_partition_id.join(
        F.broadcast(offsets), F.struct(key, "_slice") == F.col("_place"), "left"
    ).select(
        *df.columns,
        (F.zeroifnull("_carried") + F.zeroifnull(local_sum)).alias(output_col),
    )
