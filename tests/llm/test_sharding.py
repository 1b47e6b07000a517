"""Shards are balanced by byte size, and rebalancing the slot map minimises data movement."""

import random
from collections import Counter

import pytest

from starsift.llm import sharding
from starsift.llm.sharding import SlotMap
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def _loads(slot_map, slot_sizes):
    shard_sizes = [0] * slot_map.n_shards
    for shard, size in zip(slot_map.owners, slot_sizes, strict=True):
        shard_sizes[shard] += size
    return shard_sizes


def test_shards_are_balanced_despite_hot_key(spark):
    hot_text = generate_text(0, 60)
    texts = [
        *(generate_text(seed // 2 + 1, 20 + seed // 2 % 90) for seed in range(2000)),
        *[hot_text] * 1000,
    ]
    docs = documents(spark, list(enumerate(texts)))
    sharded_df = sharding.assign_shards(docs, sharding.plan_shards(docs, 10))
    rows = sharding.number_rows(sharded_df, ["doc_id"]).collect()
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(10)
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop(hot_text) == 10 and set(shards_per_text.values()) == {1}
    for shard in range(10):
        positions = sorted(row.position for row in rows if row.shard == shard)
        assert positions == list(range(len(positions)))


def test_writes_edge_case_rows_exactly_once_and_saves_slot_map(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    path = str(tmp_path / "shards")
    slot_map = sharding.plan_shards(docs, 3)
    sharded_df = sharding.number_rows(
        sharding.assign_shards(docs, slot_map), ["doc_id"]
    )
    sharding.write_shards(sharded_df, slot_map, path)
    rows = spark.read.parquet(path).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert len({(row.shard, row.position) for row in rows}) == len(EDGE_CASE_ROWS)
    assert all(row.size == len((row.text or "").encode()) + 16 for row in rows)
    assert all(row.shard == slot_map.owners[row.virtual_slot] for row in rows)
    assert (
        keeps_clashing_columns(rows)
        and SlotMap.load(spark, f"{path}/_slot_maps") == slot_map
    )


def test_empty_input_yields_balanced_slot_map_with_immutable_versions(spark, tmp_path):
    map_v1 = sharding.plan_shards(documents(spark, []), 4, n_slots=64)
    assert Counter(map_v1.owners) == dict.fromkeys(range(4), 16)
    map_v2 = sharding.rebalance(map_v1, [1] * 64, 8)
    for slot_map in (map_v1, map_v2):
        slot_map.save(spark, str(tmp_path))
    assert [SlotMap.load(spark, str(tmp_path), version) for version in (1, None)] == [
        map_v1,
        map_v2,
    ]
    with pytest.raises(FileExistsError):
        map_v1.save(spark, str(tmp_path))


@pytest.mark.parametrize("n_shards", [39, 40, 41])
def test_rebalance_data_movement_is_near_minimal(n_shards):
    rng = random.Random(0)
    slot_sizes = [rng.randrange(1000) for _ in range(8192)]
    balanced_map = sharding.rebalance(SlotMap(1, 40, [0] * 8192, []), slot_sizes)
    resized_map = sharding.rebalance(balanced_map, slot_sizes, n_shards)
    shard_sizes = _loads(resized_map, slot_sizes)
    assert resized_map.version == 3 and max(shard_sizes) < 1.03 * min(shard_sizes)
    moved_bytes = sum(
        slot_sizes[slot] for slot in resized_map.moved_since(balanced_map)
    )
    assert moved_bytes <= abs(n_shards - 40) * 1.05 * sum(slot_sizes) / 40
