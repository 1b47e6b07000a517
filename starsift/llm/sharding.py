"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot is a hash of its text, so it is stable and identical texts are co-located. Only the
small slot-to-shard map is ever updated, and rebalancing moves as few slots as it can.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left, insort
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.folders import Folder
from starsift.llm.tables import typed_literal, materialise, text_or_empty
from starsift.operators.ranking import with_exclusive_prefix_sum

RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned shard layout, in which ``owners`` maps each virtual slot to its shard.

    ``scattered`` holds the hot keys: hashes of the few texts with too many duplicates to co-locate.
    """

    version: int
    n_shards: int
    owners: list[int]
    scattered: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots assigned to a different shard than in ``previous``."""
        assignments = enumerate(zip(previous.owners, self.owners, strict=True))
        return [
            slot
            for slot, (old_shard, new_shard) in assignments
            if old_shard != new_shard
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this version to the folder ``path``. Existing versions are never overwritten."""
        folder = Folder(spark, path)
        file_name = _slot_map_file_name(self.version)
        if (folder / file_name).exists():
            raise FileExistsError(f"{path} already holds version {self.version}")
        folder.write_note(file_name, json.dumps(asdict(self)))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> SlotMap:
        """Load a version from the folder ``path``, defaulting to the latest."""
        folder = Folder(spark, path)
        files = [name for name in folder.names() if name.endswith(".json")]
        if not files:
            raise FileNotFoundError(f"{path} holds no slot map")
        return cls(
            **json.loads(
                folder.read_note(_slot_map_file_name(version) if version else files[-1])
            )
        )


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    n_slots: int = 8192,
    id_column: str = "doc_id",
    text: str = "text",
) -> SlotMap:
    """Build the initial slot map by assigning slots, largest first, to the least-loaded shard.

    A text whose duplicates would fill more than half a shard, by bytes or by rows, is a hot key and
    is salted by id to spread it across all slots. There are fewer than four hot keys per shard.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    records = materialise(_record_metadata(docs, id_column, text), "record-sizes")
    aggregates = F.count("*").alias("n_rows"), F.zeroifnull(F.sum("size")).alias("size")
    n_rows, total_bytes = records.agg(*aggregates).first()
    hash_stats = records.groupBy("hash").agg(*aggregates)
    is_hot = (2 * n_shards * F.col("n_rows") > n_rows) | (
        2 * n_shards * F.col("size") > total_bytes
    )
    hot_keys = sorted(
        row.hash for row in hash_stats.filter((F.col("n_rows") > 1) & is_hot).collect()
    )
    placeholder_map = SlotMap(1, n_shards, [0] * n_slots, hot_keys)
    sizes = _sizes_by_slot(records, placeholder_map)
    return replace(
        placeholder_map, owners=_ShardLayout(sizes, [None] * n_slots, n_shards).owners()
    )


def slot_sizes(
    docs: DataFrame, slot_map: SlotMap, id_column: str = "doc_id", text: str = "text"
) -> list[int]:
    """Return the total size in bytes of the ``docs`` in each virtual slot."""
    return _sizes_by_slot(_record_metadata(docs, id_column, text), slot_map)


def rebalance(
    slot_map: SlotMap,
    sizes: list[int],
    n_shards: int | None = None,
    tolerance: float = 0.02,
) -> SlotMap:
    """Return the next version of a slot map for new :func:`slot_sizes` or a new shard count.

    Slots move only out of removed shards, and from overloaded shards to the least-loaded one.
    Rebalancing stops once no two shards differ by more than ``tolerance`` times the mean size, or
    no move would reduce the gap.
    """
    n_shards = slot_map.n_shards if n_shards is None else n_shards
    if not 0 < n_shards <= len(sizes):
        raise ValueError("there must be at least one shard, and a slot for each")
    retained_owners = [shard if shard < n_shards else None for shard in slot_map.owners]
    layout = _ShardLayout(sizes, retained_owners, n_shards)
    while layout.level_once(tolerance * sum(sizes) / n_shards):
        pass
    return SlotMap(slot_map.version + 1, n_shards, layout.owners(), slot_map.scattered)


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add or replace the ``size``, ``virtual_slot`` and ``shard`` columns, without a shuffle.

    The size is the text's UTF-8 byte length plus 16, with null text treated as empty. Duplicate
    rows share a slot, and a null id is hashed like any other.
    """
    slot = _virtual_slot(slot_map, F.xxhash64(text_or_empty(text)), id_column)
    with_slots = docs.withColumns({"size": _record_size(text), "virtual_slot": slot})
    return with_slots.withColumn(
        "shard", F.get(typed_literal(slot_map.owners, "array<int>"), "virtual_slot")
    )


def number_rows(
    sharded: DataFrame, order_by: list[str], output_column: str = "position"
) -> DataFrame:
    """Add a zero-based row number per shard as ``output_column``, ordered by slot and ``order_by``.

    No task has to process an entire shard. Tied rows get consecutive numbers.
    """
    columns = ["shard", "virtual_slot", *order_by]
    keys = [f"_{i}" for i in range(len(columns))]
    packed = (
        sharded.drop(output_column).select(F.struct("*"), *columns).toDF("row", *keys)
    )
    numbered = with_exclusive_prefix_sum(packed, keys[0], keys[1:], F.lit(1), "number")
    return numbered.select("row.*", F.col("number").alias(output_column))


def write_shards(sharded: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write rows to a new folder as Parquet partitioned by shard, along with the slot map.

    Files are sorted by slot, so slots moved by a later version can be read selectively.
    """
    sort_keys = ["shard", "virtual_slot"]
    sorted_df = sharded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.write.partitionBy("shard").parquet(path)
    slot_map.save(sharded.sparkSession, f"{path}/_slot_maps")


class _ShardLayout:
    """Each shard's slots, sorted by size. Unassigned slots are placed greedily, largest first."""

    def __init__(self, sizes: list[int], owners: list[int | None], n_shards: int):
        self._slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
        self._loads = [0] * n_shards
        for slot, shard in enumerate(owners):
            if shard is not None:
                self._put(shard, sizes[slot], slot)
        # Balance empty slots by slot count, so that future records are also spread evenly.
        unassigned = [slot for slot, shard in enumerate(owners) if shard is None]
        load_heap = [(load, shard) for shard, load in enumerate(self._loads)]
        heapq.heapify(load_heap)
        for slot in sorted(
            filter(sizes.__getitem__, unassigned), key=sizes.__getitem__, reverse=True
        ):
            shard = load_heap[0][1]
            self._put(shard, sizes[slot], slot)
            heapq.heapreplace(load_heap, (self._loads[shard], shard))
        count_heap = sorted(
            (len(slots), shard) for shard, slots in enumerate(self._slots)
        )
        for slot in (slot for slot in unassigned if not sizes[slot]):
            count, shard = count_heap[0]
            self._put(shard, 0, slot)
            heapq.heapreplace(count_heap, (count + 1, shard))

    def level_once(self, max_gap: float) -> bool:
        """Try to move one slot to the least-loaded shard, and return whether one was moved.

        The slot is taken from an overloaded shard and is the closest in size to half the load gap.
        """
        target, *sources = sorted(range(len(self._loads)), key=self._loads.__getitem__)
        for source in reversed(sources):
            gap, slots = self._loads[source] - self._loads[target], self._slots[source]
            if gap <= max_gap:
                break
            idx = bisect_left(slots, (gap / 2,))
            candidates = [
                entry
                for entry in slots[max(idx - 1, 0) : idx + 1]
                if 0 < entry[0] < gap
            ]
            if candidates:
                size, slot = min(candidates, key=lambda entry: abs(gap - 2 * entry[0]))
                slots.remove((size, slot))
                self._loads[source] -= size
                self._put(target, size, slot)
                return True
        return False

    def owners(self) -> list[int]:
        shard_by_slot = {
            slot: shard for shard, slots in enumerate(self._slots) for _, slot in slots
        }
        return [shard_by_slot[slot] for slot in range(len(shard_by_slot))]

    def _put(self, shard: int, size: int, slot: int) -> None:
        insort(self._slots[shard], (size, slot))
        self._loads[shard] += size


def _record_size(text: str) -> Column:
    return F.octet_length(text_or_empty(text)).cast("bigint") + RECORD_OVERHEAD_BYTES


def _record_metadata(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    metadata = docs.select(
        id_column, F.xxhash64(text_or_empty(text)), _record_size(text)
    )
    return metadata.toDF("id", "hash", "size")


def _sizes_by_slot(records: DataFrame, slot_map: SlotMap) -> list[int]:
    sizes = dict(
        records.groupBy(_virtual_slot(slot_map, F.col("hash"), "id"))
        .sum("size")
        .collect()
    )
    return [sizes.get(slot, 0) for slot in range(len(slot_map.owners))]


def _virtual_slot(slot_map: SlotMap, text_hash: Column, id_column: str) -> Column:
    is_hot = F.array_contains(
        typed_literal(slot_map.scattered, "array<bigint>"), text_hash
    )
    key = F.when(is_hot, F.xxhash64(text_hash, id_column)).otherwise(text_hash)
    return F.pmod(key, F.lit(len(slot_map.owners))).cast("int")


def _slot_map_file_name(version: int) -> str:
    return f"slot-map-{version:09}.json"
