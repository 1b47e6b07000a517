"""Table size estimation for broadcast and partitioning decisions."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starsift.session import (
    SHUFFLE_PARTITIONS,
    broadcast_bytes,
    get_text_bytes_per_task,
    using_settings,
)

_MIN_FILE_SPLIT_BYTES = 4 * 1024 * 1024
_WORD_BYTES = 8


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on file size for scans but far too high after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a Parquet scan with only projections and filters on top.

    There is no benefit to materializing such a DataFrame.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )


def is_estimated_broadcastable(rows: DataFrame, bounded: bool = False) -> bool:
    """Return whether the size estimate is within the broadcast threshold, without running a job."""
    return estimated_bytes(rows) <= broadcast_bytes(rows.sparkSession, bounded)


def fits_broadcast(rows: DataFrame, bounded: bool = False) -> bool:
    """Return whether a table is small enough to broadcast.

    Compressed files can be many times smaller than their data, so a table that passes the estimate
    is also checked by its uncompressed size. This bounds its row count too.
    """
    if not is_estimated_broadcastable(rows, bounded):
        return False
    uncompressed_size = rows.agg(
        F.sum(_uncompressed_bytes(F.struct("*"), rows.schema))
    ).first()[0]
    return (uncompressed_size or 0) <= broadcast_bytes(rows.sparkSession, bounded)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough, otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use every core, ahead of expensive per-row work.

    Larger scans already have enough input splits and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(rows) >= cores * _MIN_FILE_SPLIT_BYTES:
        return rows
    return rows.repartition(cores)


def limit_text_partition_size(texts: DataFrame) -> AbstractContextManager[None]:
    """Limit shuffle partitions to a few megabytes of ``texts`` within a ``with`` block.

    Spark sizes partitions by compressed bytes, but tokenized text needs about 50 times that much
    memory. The partition count is therefore derived from the file size, and small partitions are
    not coalesced into large ones.
    """
    spark = texts.sparkSession
    bytes_per_task = get_text_bytes_per_task(texts.sparkSession)
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if is_file_scan(texts):
        n_partitions = max(
            n_partitions, math.ceil(estimated_bytes(texts) / bytes_per_task)
        )
    settings = {
        SHUFFLE_PARTITIONS: str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(bytes_per_task),
    }
    return using_settings(spark, settings)


def _uncompressed_bytes(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_uncompressed_bytes(value[f.name], f.dataType) for f in data_type),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            base_size,
            lambda acc, x: acc + _uncompressed_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, base_size)
    if isinstance(data_type, StringType | BinaryType | MapType):
        return base_size + F.zeroifnull(F.octet_length(value.cast("string")))
    return base_size
