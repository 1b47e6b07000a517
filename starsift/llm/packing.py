"""Best-fit packing of documents into training sequences of several permitted lengths.

Chunks are placed longest first, each into the open sequence with the tightest fit. If none has
room, a new sequence is opened at the length with the lowest cost per token it could still hold.
Finally, every sequence is resized to the cheapest length that fits its contents. This is repeated
with each length as the minimum for new sequences, and the cheapest plan is chosen (Kang and Park,
2003; Crainic et al., 2011).

Chunks are hash-partitioned into pools of bounded size that are packed independently. Only lengths
and ids are shuffled, and each pool wastes at most about one sequence compared with packing
globally.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.llm.tables import materialise
from starsift.operators.joins import lookup_join

Costs = Mapping[int, float]


def transformer_costs(
    lengths: Iterable[int], overhead: float = 128, attention_scale: float = 32768
) -> dict[int, float]:
    """Estimate the compute cost of each sequence length, in token equivalents.

    Each has a fixed ``overhead``, and attention doubles the per-token cost at ``attention_scale``.
    """
    return {
        length: overhead + length * (1 + length / attention_scale) for length in lengths
    }


DEFAULT_COSTS = transformer_costs([512, 1024, 2048, 4096, 8192])


def pack_documents(
    docs: DataFrame,
    costs: Costs = DEFAULT_COSTS,
    pool_size: int = 4096,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Assign the tokens of ``docs`` to sequences, given the ``costs`` of the permitted lengths.

    A document is split only if it exceeds the maximum length, into full chunks and a remainder.
    Each output row holds the document id, the chunk's ``token_start`` and ``n_tokens``, and the
    ``sequence_id``, its ``capacity`` and the chunk's ``offset`` in it. A document whose length is
    null or not positive gets one row with zero tokens and a null sequence. Null ids and duplicate
    rows are packed like any others, ties are broken by id, and other columns are ignored.
    """
    if pool_size < 1 or min(costs, default=0) < 1:
        raise ValueError("pool_size and all sequence lengths must be positive")
    max_length = max(costs)
    total = F.greatest(F.col(length_column).cast("bigint"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    n_tokens = F.least(F.col("total") - F.col("token_start"), F.lit(max_length)).cast(
        "int"
    )
    chunks = (
        _number_duplicates(docs.select(id_column, total).toDF("id", "total"), pool_size)
        .withColumn("token_start", F.explode(starts))
        .select("id", "copy", "token_start", n_tokens.alias("n_tokens"))
    )
    chunks = materialise(chunks, "pieces")
    n_pools = max(math.ceil(chunks.count() / pool_size), 1)
    pool = F.pmod(F.xxhash64("id", "copy", "token_start", "n_tokens"), F.lit(n_pools))
    pooled = chunks.withColumn("pool", pool).drop("copy")
    placement_schema = StructType.fromDDL(
        "sequence_id bigint, capacity int, offset int"
    )

    def pack_pool(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("id", "ascending"),
            ("token_start", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        sizes = [size for size in table["n_tokens"].to_pylist() if size]
        sequences, offsets, capacities = map(np.array, best_fit(sizes, costs))
        sequences = sequences.astype(np.int64)
        sequence_ids = sequences * n_pools + table["pool"][0].as_py()
        columns = (
            sequence_ids,
            capacities[sequences].astype(np.int32),
            offsets.astype(np.int32),
        )
        for name, values in zip(
            placement_schema.names, map(pa.array, columns), strict=True
        ):
            null_padding = pa.nulls(len(table) - len(sizes), values.type)
            table = table.append_column(name, pa.concat_arrays([values, null_padding]))
        return table.drop_columns("pool")

    schema = StructType([*pooled.drop("pool").schema, *placement_schema])
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .withColumnRenamed("id", id_column)
    )


def build_sequences(
    placements: DataFrame,
    docs: DataFrame,
    pad_id: int,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Build the padded ``input_ids`` of each sequence and its ``segments`` for attention masking.

    Tokens are looked up in ``docs`` by id. Rows that share an id, including null, must have the
    same tokens.
    """
    key = F.struct(F.col(id_column).alias("id")).alias("key")
    tokens = docs.select(key, F.col(tokens_column).alias("tokens")).dropDuplicates(
        ["key"]
    )
    assigned = placements.filter(F.col("sequence_id").isNotNull()).select(
        key, "token_start", "n_tokens", "sequence_id", "capacity", "offset"
    )
    chunk_tokens = F.slice(
        "tokens", (F.col("token_start") + 1).cast("int"), F.col("n_tokens")
    )
    segment = F.struct(
        "offset", "n_tokens", F.col("key.id").alias(id_column), "token_start"
    )
    chunks = F.collect_list(
        F.struct(segment.alias("segment"), chunk_tokens.alias("tokens"))
    )
    joined = lookup_join(assigned, tokens, "key")
    sequences = joined.groupBy("sequence_id", "capacity").agg(
        F.sort_array(chunks).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        _pad_tokens(F.flatten("pieces.tokens"), F.col("capacity"), pad_id).alias(
            "input_ids"
        ),
        F.col("pieces.segment").alias("segments"),
    )


def best_fit(sizes: list[int], costs: Costs) -> tuple[list[int], list[int], list[int]]:
    """Pack descending ``sizes``; return their sequences and offsets, and sequence capacities."""
    plans = (_fill_sequences(sizes, costs, min_length) for min_length in sorted(costs))
    return min(plans, key=lambda plan: sum(costs[capacity] for capacity in plan[2]))


def _number_duplicates(df: DataFrame, batch_size: int) -> DataFrame:
    """Number duplicate rows from 1 in a ``copy`` column so that they also spread across pools.

    Duplicates are counted, and each count is split into batches and repartitioned before exploding.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch_end = F.least(F.col("first") + (batch_size - 1), "count")
    return (
        df.groupBy(df.columns)
        .count()
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "count", F.lit(batch_size)))
        )
        .repartition(n_partitions, *df.columns, "first")
        .select(*df.columns, F.explode(F.sequence("first", batch_end)).alias("copy"))
    )


def _fill_sequences(
    sizes: list[int], costs: Costs, min_length: int
) -> tuple[list[int], list[int], list[int]]:
    lengths, remaining_tokens = sorted(costs), sum(sizes)
    open_sequences: list[tuple[int, int]] = []
    sequences, offsets, used_tokens = [], [], []
    for size in sizes:
        best_index = bisect_left(open_sequences, (size,))
        if best_index < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_index)
        else:
            candidates = lengths[bisect_left(lengths, max(size, min_length)) :]
            _, free_space = min(
                (costs[length] / min(length, remaining_tokens), length)
                for length in candidates
            )
            sequence = len(used_tokens)
            used_tokens.append(0)
        sequences.append(sequence)
        offsets.append(used_tokens[sequence])
        used_tokens[sequence] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence))
    capacities = [
        min(lengths[bisect_left(lengths, used) :], key=costs.get)
        for used in used_tokens
    ]
    return sequences, offsets, capacities


def _pad_tokens(tokens: Column, capacity: Column, pad_id: int) -> Column:
    return F.concat(tokens, F.array_repeat(F.lit(pad_id), capacity - F.size(tokens)))
