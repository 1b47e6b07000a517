"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate tables are written to shared storage so that they survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starsift.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access, kept until the application ends."""
    temp_folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    _scoped_temp_folders.get([]).append(temp_folder)
    return f"{temp_folder.path}/{label}"


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch directories created inside the ``with`` block on exit.

    Nothing that is read after the block may depend on them.
    """
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.discard()


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage, lets multiple consumers reuse one computation, and replaces Spark's size
    estimate with the actual size.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to shared storage, truncating lineage but preserving partitions and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            TemporaryFolder(spark, get_checkpoint_root(spark)).path
        )
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` inside a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
