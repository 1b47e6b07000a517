"""Skew-aware joins and aggregations for tables dominated by a few businesses, authors or words."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    is_file_scan,
    is_estimated_broadcastable,
)
from starsift.scratch import materialize
from starsift.session import rows_per_task

# Hot keys are tracked by hash bucket, which bounds the broadcast size without dropping any key.
KEY_CLASSES = 1 << 19

# Minimum share of all occurrences for a word to count as common. At most 200,000 words qualify.
COMMON_WORD_SHARE = 5e-6

SALT = "_salt"

# Scans larger than this many bytes times rows_per_task rarely fit one task, so skip counting them.
_PACKED_ROW_BYTES = 128

# Partitioning by key gives uneven tasks, so schedule extra ones for cores that finish early.
_TASKS_PER_CORE = 2


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join the large, possibly skewed ``rows`` to a ``lookup`` table with few rows per key.

    See :meth:`Lookup.join`.
    """
    return Lookup(lookup, key, bounded=bounded).join(rows, how, hot)


def vocabulary_join(
    rows: DataFrame,
    vocabulary: DataFrame,
    key: str,
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join word occurrences to a vocabulary of any size, using an inner or left join.

    The vocabulary grows with the corpus, but a small set of common words accounts for nearly all
    occurrences. Those words use a broadcast join, so only occurrences of rare words are shuffled.
    ``rows`` is evaluated once in either case.
    """
    vocab_lookup = Lookup(vocabulary, key)
    if vocab_lookup.is_broadcast:
        return vocab_lookup.join(rows, how)
    threshold = vocab_lookup.table.agg(
        F.sum(frequency_col) * COMMON_WORD_SHARE
    ).scalar()
    common_words = materialize(
        vocab_lookup.table.filter(F.col(frequency_col) >= threshold), "common-words"
    )
    flagged = rows.join(F.broadcast(common_words), key, "left").withColumn(
        "_rare", F.isnull(frequency_col)
    )
    flagged = materialize(flagged, "occurrences", partition_by="_rare")
    rare_rows = flagged.filter("_rare").select(*rows.columns)
    return (
        flagged.filter("NOT _rare")
        .drop("_rare")
        .unionByName(vocab_lookup.join(rare_rows, how))
    )


def expanding_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, partitioned according to its output size.

    Hot keys are salted: their distinct ``left`` rows are spread over as many tasks as the output
    needs, and their ``right`` rows are replicated to each. Both sides are read twice, so they
    should be cheap to compute.
    """
    spark = left.sparkSession
    tagged_keys = (
        left.select(key, F.lit(True))
        .union(right.select(key, F.lit(False)))
        .toDF(key, "_left")
    )
    n_pairs = F.count_if("_left") * F.greatest(F.count_if(~F.col("_left")), F.lit(1))
    key_loads = tagged_keys.groupBy(key).agg(
        (n_pairs / rows_per_task(spark)).alias("_load")
    )
    key_loads = materialize(key_loads, "join-loads")
    total_load, max_load = (
        key_loads.agg(F.sum("_load"), F.max("_load")).fillna(0).first()
    )
    join_keys = [key]
    if max_load > 1:
        hot_lookup = Lookup(key_loads.filter(F.col("_load") > 1), key)
        join_keys = [key, SALT]
        n_salts = F.coalesce(F.ceil("_load"), F.lit(1))
        left_salt = F.pmod(F.xxhash64(*left.columns), n_salts)
        right_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        left = hot_lookup.join(left, "left").withColumn(SALT, left_salt).drop("_load")
        right = (
            hot_lookup.join(right, "left").withColumn(SALT, right_salts).drop("_load")
        )
    # An explicit partition count stops Spark from coalescing partitions with small inputs.
    n_partitions = max(math.ceil(total_load), spark.sparkContext.defaultParallelism)
    return (
        left.repartition(n_partitions, *join_keys)
        .join(right.repartition(n_partitions, *join_keys), join_keys)
        .drop(SALT)
    )


def summarise_per_key(
    rows: DataFrame,
    key: str,
    summarise: Callable[[DataFrame], DataFrame],
    row_load: Column,
) -> DataFrame:
    """Compute ``summarise(rows)`` in one shuffle. Every grouping in it must include ``key``.

    ``row_load`` is the fraction of a task's capacity that one row uses. Rows are repartitioned by
    key, with the partition count set by the total load. Keys that exceed the average task load are
    aggregated separately, using the aggregation's own shuffles. ``rows`` is read up to three
    times, so it should be cheap to compute.
    """
    key_loads = materialize(
        rows.groupBy(key).agg(F.sum(row_load).alias("_load")), "key-loads"
    )
    total_load, max_load = (
        key_loads.agg(F.sum("_load"), F.max("_load")).fillna(0).first()
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    # An explicit partition count stops Spark from coalescing partitions with small inputs.
    n_partitions = max(math.ceil(total_load), _TASKS_PER_CORE * cores)
    if max_load <= total_load / n_partitions:
        return summarise(rows.repartition(n_partitions, key))
    key_bucket = _key_class(F.xxhash64(key))
    hot_keys = key_loads.filter(F.col("_load") > total_load / n_partitions)
    hot_buckets = F.broadcast(hot_keys.select(key_bucket.alias("_class")).distinct())
    regular_rows = rows.join(hot_buckets, key_bucket == F.col("_class"), "left_anti")
    hot_rows = rows.join(hot_buckets, key_bucket == F.col("_class"), "left_semi")
    return summarise(regular_rows.repartition(n_partitions, key)).unionByName(
        summarise(hot_rows)
    )


class Lookup:
    """A lookup table with few rows per ``key``, sized once and reusable across joins.

    Set ``large`` for a table known to be large in practice: it is never measured or broadcast.
    Set ``bounded`` for one that does not grow with the data: only the library's own size limit
    applies to it.
    """

    def __init__(
        self, table: DataFrame, key: str, large: bool = False, bounded: bool = False
    ):
        if large:
            table = table.hint("shuffle_hash")
        elif not is_estimated_broadcastable(table, bounded) and not is_file_scan(table):
            # The size estimate may be far too high, so materialize before ruling out a broadcast.
            table = materialize(table, "lookup")
        self.table = table
        self.key = key
        self.is_broadcast = not large and fits_broadcast(table, bounded)

    def join(
        self, rows: DataFrame, how: str = "inner", hot: HotKeys | None = None
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. ``how`` is inner, left, left_semi or left_anti.

        The table is broadcast if it is small enough. Otherwise both sides are shuffled and the hot
        keys of ``rows`` are salted. Detecting hot keys evaluates ``rows`` a second time, unless
        ``hot`` supplies counts from a cheaper table with the same keys.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup join cannot keep unmatched lookup rows: {how}")
        if self.is_broadcast:
            return rows.join(F.broadcast(self.table), self.key, how)
        if rows.isStreaming:
            # Micro-batches are bounded, so no key can exceed one task's capacity.
            return rows.join(self.table, self.key, how)
        hot = hot or HotKeys(rows, self.key)
        if not hot.has_any(self.key):
            return rows.join(self.table, self.key, how)
        replicated = hot.replicate(self.table, self.key)
        return (
            hot.split(rows, self.key).join(replicated, [self.key, SALT], how).drop(SALT)
        )


class HotKeys:
    """Detect and salt key values that have too many rows for one task.

    All key columns are counted lazily in a single pass. Each hot value gets a number of salts
    proportional to its row count. Nearly all other values keep a single salt, so the other side of
    a join barely grows. Null is treated like any other value. If ``rows`` is pre-aggregated,
    ``weight`` names its count column.
    """

    def __init__(self, rows: DataFrame, *keys: str, weight: str | None = None):
        self._rows = rows
        self._keys = keys
        self._weight = F.col(weight) if weight else F.lit(1)

    def has_any(self, key: str) -> bool:
        """Return whether the column has any hot values."""
        return not self._fits_one_task and not self._salts_of(key).isEmpty()

    def split(self, rows: DataFrame, key: str) -> DataFrame:
        """Salt each row by its input partition ID, so even exact duplicates are spread out."""
        return self._add_salt(
            rows, key, lambda n_salts: F.spark_partition_id() % n_salts
        )

    def replicate(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._add_salt(
            lookup, key, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        )

    @cached_property
    def _fits_one_task(self) -> bool:
        """Whether the input is a small file scan that fits one task (cheaper than grouping it)."""
        max_rows = rows_per_task(self._rows.sparkSession)
        if (
            not is_file_scan(self._rows)
            or estimated_bytes(self._rows) > max_rows * _PACKED_ROW_BYTES
        ):
            return False
        n_rows = self._rows.agg(F.sum(self._weight)).first()[0] or 0
        return n_rows <= max_rows

    @cached_property
    def _salts(self) -> DataFrame:
        hashes = F.posexplode(F.array(*map(F.xxhash64, self._keys))).alias(
            "_column", "_hash"
        )
        n_salts = F.ceil(F.col("_n") / rows_per_task(self._rows.sparkSession))
        by_hash = self._rows.select(hashes, self._weight.alias("_n")).groupBy(
            "_column", "_hash"
        )
        hot_hashes = by_hash.agg(F.sum("_n").alias("_n")).filter(n_salts > 1)
        by_bucket = hot_hashes.groupBy(
            "_column", _key_class(F.col("_hash")).alias("_class")
        )
        return materialize(by_bucket.agg(F.max(n_salts).alias("_n_salts")), "hot-keys")

    def _salts_of(self, key: str) -> DataFrame:
        return self._salts.filter(F.col("_column") == self._keys.index(key)).drop(
            "_column"
        )

    def _add_salt(
        self, rows: DataFrame, key: str, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        same_bucket = _key_class(F.xxhash64(key)) == F.col("_class")
        with_salt_counts = rows.join(
            F.broadcast(self._salts_of(key)), same_bucket, "left"
        )
        return with_salt_counts.select(
            *rows.columns, salt_fn(F.coalesce("_n_salts", F.lit(1))).alias(SALT)
        )


def _key_class(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(KEY_CLASSES))
