"""Backfill by running a streaming job over archived tables, one slice at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.folders import Folder
from starsift.operators.sizing import estimated_bytes
from starsift.scratch import scratch_path

_ARCHIVE_BYTES_PER_STATE_PARTITION = 1024**3
_BATCH_BYTES_PER_CORE = 256 * 1024**2


class Replay:
    """Replays archived tables as file streams that deliver every row exactly once.

    ``streams`` holds one streaming DataFrame per table. Each iteration of :meth:`deliveries`
    publishes the next slice. Between iterations, start or resume the job and let it catch up in
    size-limited micro-batches.
    """

    def __init__(self, *tables: DataFrame, n_slices: int = 3):
        spark = tables[0].sparkSession
        self._n_slices = n_slices
        self._folders = [Folder(spark, scratch_path(spark, "replay")) for _ in tables]
        self.streams = [
            self._prepare(*pair) for pair in zip(tables, self._folders, strict=True)
        ]
        self.state_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(
                sum(map(estimated_bytes, tables)) / _ARCHIVE_BYTES_PER_STATE_PARTITION
            ),
        )

    def deliveries(self) -> Iterator[int]:
        """Move each table's next slice into its stream's input directory and yield its index."""
        for slice_index in range(self._n_slices):
            for folder in self._folders:
                staged_slice = folder / f"waiting/slice={slice_index}"
                if staged_slice.exists():
                    staged_slice.move_to(folder / f"inbox/{slice_index}")
            yield slice_index

    def _prepare(self, df: DataFrame, folder: Folder) -> DataFrame:
        sliced_df = df.withColumn(
            "slice", F.monotonically_increasing_id() % self._n_slices
        )
        sliced_df.write.partitionBy("slice").parquet((folder / "waiting").path)
        spark = df.sparkSession
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.schema(df.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.option("recursiveFileLookup", True).parquet(
            (folder / "inbox").make().path
        )
