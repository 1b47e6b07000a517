"""Exports for downstream tools. Writing to an existing path fails unless ``replace`` is set."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starsift.folders import Folder
from starsift.sources.dumps import CSV_DIALECT, csv_reader


def write_csv(rows: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``rows`` to a CSV directory, preserving row order, with a header in every file.

    Nulls are written as empty fields and empty strings as ``""``, so no string reads back as null.
    """
    writer = (
        _overwrite_writer(rows, path, own=r"part-.*\.csv") if replace else rows.write
    )
    writer.options(**CSV_DIALECT).csv(path, header=True, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back exactly what :func:`write_csv` wrote."""
    return csv_reader(spark).schema(schema).load(path, header=True, lineSep="\n")


def publish(
    rows: DataFrame, path: str, partition_by: str | None = None, replace: bool = False
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by ``partition_by``, and read it back."""
    output_pattern = f"{partition_by}=.*" if partition_by else r"part-.*\.parquet"
    writer = _overwrite_writer(rows, path, output_pattern) if replace else rows.write
    writer.parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def check_safe_to_overwrite(spark: SparkSession, path: str, own: str) -> None:
    """Raise unless ``path`` contains only Spark markers and entries matching the regex ``own``.

    Spark's overwrite mode clears the directory, so this prevents data loss from a mistyped path.
    """
    expected = re.compile(rf"{own}|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc")
    unexpected = [
        name for name in Folder(spark, path).names() if not expected.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected[0]!r}"
        )


def _overwrite_writer(rows: DataFrame, path: str, own: str) -> DataFrameWriter:
    check_safe_to_overwrite(rows.sparkSession, path, own)
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
