"""Checkpoint, trigger and state store configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.folders import Folder
from starsift.scratch import short_lived_scratch
from starsift.session import using_settings
from starsift.sources.store import Store, TableSpec

# No query drops late data, so state is unbounded. RocksDB keeps it off-heap, changelog
# checkpointing uploads only each batch's changes, and not tracking row counts saves a read per write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write their output and checkpoints to ``store``.

    Restarting a query on the same store resumes from its checkpoint. With an ``interval`` such as
    ``"1 minute"``, a query runs until stopped; otherwise it stops after processing all available
    data. ``state_partitions`` is fixed when a query first starts and defaults to the session's
    shuffle partition count.
    """

    store: Store
    interval: str | None = None
    state_partitions: int | None = None

    def each_batch(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch``, which must be idempotent."""
        return self._start(
            name, df.writeStream.foreachBatch(short_lived_scratch()(write_batch))
        )

    def keep_current(self, agg_df: DataFrame, spec: TableSpec) -> StreamingQuery:
        """Upsert the aggregates updated by each micro-batch. Replays are idempotent."""
        table = self.store.table(spec)
        writer = agg_df.writeStream.outputMode("update")
        return self._start(
            spec.name, writer.foreachBatch(lambda batch, _: table.upsert(batch))
        )

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append to the Parquet sink ``name``, whose metadata log ensures exactly-once output."""
        writer = df.writeStream.format("parquet").option("path", self.store.path(name))
        return self._start(name, writer)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = Folder(self.store.spark, self.store.path(f"_checkpoints/{name}"))
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_SETTINGS)
        if checkpoint.is_mounted():
            settings |= _MOUNTED_DISK_SETTINGS
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session configuration when it starts.
        with using_settings(self.store.spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )
