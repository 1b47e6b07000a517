"""An incremental index of sparse suffix arrays, organized into log-structured levels.

Each batch of texts gets its own suffix array, which is merge-joined against the existing levels and
then appended as the newest level. Levels of similar size are compacted, so both the number of
levels and the number of rewrites per suffix are logarithmic (Bentley and Saxe, 1980).

Suffixes are sampled with minimizers (Grabowski and Raniszewski, 2015), so no long match is missed.
Each window of the minimum match length selects one suffix starting in it, based only on its own
bytes. Identical windows therefore select suffixes with a common prefix, and the sample is sparse
because adjacent windows usually select the same suffix. Suffixes are sorted by ``head``, the prefix
guaranteed to lie inside the window.

All levels share the same bucketing, so scans and merges stream through sorted files and only new
batches are shuffled. Duplicate heads are aggregated into one entry to avoid bucket skew.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.folders import Folder
from starsift.llm.arrays import unflatten_bytes, flatten_bytes, map_batches
from starsift.llm.tables import (
    COMPACT_PARQUET_OPTIONS,
    SHUFFLE_CLEANUP_CONF,
    materialise,
    write_table,
)
from starsift.operators.joins import lookup_join
from starsift.operators.rows import union_all
from starsift.scratch import short_lived_scratch
from starsift.session import using_settings

# ``start`` and ``end`` span the windows that selected a suffix; ``lead`` is its offset in the span.
_LOCATION_SCHEMA = "key binary, start int, end int, lead int"
_LOCATION_COLUMNS = ("key", "start", "end", "lead")
_ENTRY_SCHEMA = f"head binary, n_suffixes bigint, {_LOCATION_SCHEMA}"

# Two levels are merged unless the older is more than this many times the size of the newer.
_GROWTH_FACTOR = 1.5
_SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
_WINDOW_BATCH_SIZE = 1 << 16
_MIN_PERIODIC_RUN = 8


class SuffixSampler:
    """Samples one suffix from the first ``reach`` positions of each ``length``-byte window."""

    def __init__(self, length: int):
        if length < 2:
            raise ValueError("a repeat must be at least two bytes long")
        max_reach = length - length // 8
        self.length = length
        self.stride = math.isqrt(max_reach)
        self.reach = max_reach - max_reach % self.stride
        self.head_bytes = length - self.reach + 1

    def suffixes(self, texts: pa.RecordBatch) -> tuple:
        """Return the head and location of each sampled suffix in a batch of ``key`` and ``text``.

        A region that repeats with a short period would yield one suffix per period. All but the
        first are collapsed into a single row that spans the region and has a null head.
        """
        data, offsets = flatten_bytes(texts["text"])
        minimizers = self._picks(data)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            minimizers[max(start, end - self.length + 1) : end] = -1
        changes = np.flatnonzero(np.diff(minimizers, prepend=-1, append=-1))
        valid = minimizers[changes[:-1]] >= 0
        starts, ends = changes[:-1][valid], changes[1:][valid] + self.length - 1
        positions = minimizers[starts]
        keep, periodic = np.ones(len(starts), bool), np.zeros(len(starts), bool)
        for first, last in _periodic_runs(data, starts, ends):
            keep[first + 1 : last], periodic[last], starts[last] = (
                False,
                True,
                starts[first],
            )
        starts, ends, positions, periodic = (
            v[keep] for v in (starts, ends, positions, periodic)
        )
        heads = data[positions[:, None] + np.arange(self.head_bytes)].ravel()
        heads = unflatten_bytes(heads, np.arange(len(starts) + 1) * self.head_bytes)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        return (
            heads.take(pa.array(np.arange(len(starts)), mask=periodic)),
            texts["key"].take(text_indices),
            starts - offsets[text_indices],
            ends - offsets[text_indices],
            pa.array(positions - starts, mask=periodic),
        )

    def _picks(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: the leftmost lowest-hash position within ``reach``."""
        padded = np.concatenate([data, np.zeros(self.reach + 8, np.uint8)])
        ngrams = np.ndarray(len(data) + self.reach, "<u8", padded, strides=1)
        excess_bits = 8 * max(8 - self.head_bytes, 0)
        minimizers = np.empty(len(data), np.int32)
        for start in range(0, len(data), _WINDOW_BATCH_SIZE):
            end = min(start + _WINDOW_BATCH_SIZE, len(data))
            hashes = (
                ngrams[start : end + self.reach - 1] << excess_bits
            ) >> excess_bits
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            minima = (hashes >> 32 << 32) | np.arange(
                start, start + len(hashes), dtype=np.uint64
            )
            width = 1
            while width < self.reach:
                step = min(width, self.reach - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            minimizers[start:end] = minima.astype(np.uint32)
        return minimizers


def _periodic_runs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield (first, last) indices of long runs of identical, overlapping, evenly spaced spans."""
    steps = np.diff(starts)
    periods = np.where((steps == np.diff(ends)) & (starts[1:] < ends[:-1]), steps, 0)
    run_bounds = np.flatnonzero(np.diff(periods, prepend=0, append=0))
    long_runs = np.flatnonzero(np.diff(run_bounds) >= _MIN_PERIODIC_RUN)
    for first, last in zip(
        run_bounds[long_runs], run_bounds[long_runs + 1], strict=True
    ):
        if period := periods[first]:
            region = data[starts[first] : ends[last]]
            mismatches = starts[first] + np.flatnonzero(
                region[period:] != region[:-period]
            )
            n_before_start = np.searchsorted(mismatches, starts[first:last])
            equals_next = n_before_start == np.searchsorted(
                mismatches, ends[first:last]
            )
            transitions = np.flatnonzero(
                np.diff(equals_next, prepend=False, append=False)
            )
            yield from (first + transitions).reshape(-1, 2)


class SuffixIndex:
    """A multi-level suffix array index stored at ``path``, created if it does not exist.

    Repeats of at least ``min_length`` bytes are guaranteed to be found. ``n_buckets`` defaults to
    the session's shuffle partition count and is fixed when the index is created. Concurrent
    writers are not supported. A batch is committed when its manifest is written, so an interrupted
    :meth:`add` is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int,
        n_buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.sampling = SuffixSampler(min_length)
        manifests = [name for name in self._folder.names() if name.endswith(".json")]
        self._state = {
            "min_length": min_length,
            "n_buckets": n_buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions")),
            "levels": [],
            "matches": [],
        }
        if manifests:
            self._state = json.loads(self._folder.read_note(manifests[-1]))
        if self._state["min_length"] != min_length:
            raise ValueError(
                f"{path} indexes repeats of {self._state['min_length']} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of entries in each level, oldest first."""
        return [level["size"] for level in self._state["levels"]]

    def add(self, texts: DataFrame) -> None:
        """Index a batch of rows with a binary ``key`` and a non-null ``text``."""
        with using_settings(
            self._spark, _SORTED_SCAN_CONF | SHUFFLE_CLEANUP_CONF
        ), short_lived_scratch():
            levels = self._merge_equal_levels(self._state["levels"])
            sampled = map_batches(
                texts, self.sampling.suffixes, f"head binary, {_LOCATION_SCHEMA}"
            )
            sampled = materialise(sampled, "suffixes")
            suffixes = sampled.filter(F.col("head").isNotNull())
            new_level = self._write_level(_aggregate_by_head(suffixes))
            duplicates = materialise(
                self._merge_scan(new_level, levels), "shared-heads"
            )
            new = lookup_join(
                suffixes, duplicates.select("head"), "head", "left_semi"
            ).drop("head")
            existing = duplicates.filter(F.col("earlier").isNotNull()).select(
                "earlier.*"
            )
            periodic = sampled.filter(F.col("head").isNull()).drop("head")
            matches_dir = f"matches-{uuid.uuid4().hex}"
            write_table(
                union_all([new, existing, periodic]), (self._folder / matches_dir).path
            )
        state = self._state | {"levels": [*levels, new_level]}
        state["matches"] = [*state["matches"], matches_dir]
        self._folder.write_note(
            f"manifest-{len(state['matches']):09}.json", json.dumps(state)
        )
        self._state = state

    def matches(self) -> DataFrame:
        """Return the location (key, start, end, lead) of every suffix with a duplicate head.

        Each location appears once. A null ``lead`` marks a periodic region.
        """
        paths = [(self._folder / name).path for name in self._state["matches"]]
        return self._spark.read.schema(_LOCATION_SCHEMA).parquet(*paths)

    def superseded(self) -> list[str]:
        """List directories orphaned by compaction or interrupted runs, which are safe to delete."""
        live = {
            *self._state["matches"],
            *(level["name"] for level in self._state["levels"]),
        }
        tables = (
            name
            for name in self._folder.names()
            if name.startswith(("level-", "matches-"))
        )
        return [(self._folder / name).path for name in tables if name not in live]

    def _merge_scan(self, new_level: dict, levels: list[dict]) -> DataFrame:
        """Find the new level's duplicate heads; ``earlier`` locates a previously unique match."""
        scan = self._read_level(new_level).select(
            "head",
            F.col("n_suffixes").alias("n_new"),
            F.lit(0).alias("n_earlier"),
            F.lit(None).cast(f"struct<{_LOCATION_SCHEMA}>").alias("earlier"),
        )
        for level in levels:
            location = F.when(F.col("n_suffixes") == 1, F.struct(*_LOCATION_COLUMNS))
            scan = scan.join(
                self._read_level(level).hint("merge"), "head", "left"
            ).select(
                "head",
                "n_new",
                (F.col("n_earlier") + F.zeroifnull("n_suffixes")).alias("n_earlier"),
                F.coalesce("earlier", location).alias("earlier"),
            )
        return scan.filter(F.col("n_new") + F.col("n_earlier") > 1).select(
            "head", F.when(F.col("n_earlier") == 1, F.col("earlier")).alias("earlier")
        )

    def _merge_equal_levels(self, levels: list[dict]) -> list[dict]:
        while (
            len(levels) > 1
            and levels[-2]["size"] <= _GROWTH_FACTOR * levels[-1]["size"]
        ):
            older, newer = map(self._read_level, levels[-2:])
            levels = [*levels[:-2], self._write_level(_merge(older, newer))]
        return [level for level in levels if level["size"]]

    def _write_level(self, entries: DataFrame) -> dict:
        name = f"level-{uuid.uuid4().hex}"
        n_buckets = self._state["n_buckets"]
        one_file_per_bucket = {
            "spark.sql.shuffle.partitions": str(n_buckets),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with using_settings(
            self._spark, one_file_per_bucket
        ), self._catalog_entry() as table:
            writer = (
                entries.write.bucketBy(n_buckets, "head")
                .sortBy("head")
                .format("parquet")
            )
            writer.saveAsTable(
                table, path=(self._folder / name).uri(), **COMPACT_PARQUET_OPTIONS
            )
            return {"name": name, "size": self._spark.table(table).count()}

    def _read_level(self, level: dict) -> DataFrame:
        location = (self._folder / level["name"]).uri().replace("'", r"\'")
        with self._catalog_entry() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (head) "
                f"SORTED BY (head) INTO {self._state['n_buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, as Spark tracks bucketing only in the catalog."""
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _aggregate_by_head(suffixes: DataFrame) -> DataFrame:
    """Count suffixes per head. Only unique heads keep a location; the rest are in the matches."""
    n_suffixes = F.count("*")
    loc_cols = (
        F.when(n_suffixes == 1, F.first(name)).alias(name) for name in _LOCATION_COLUMNS
    )
    return suffixes.groupBy("head").agg(n_suffixes.alias("n_suffixes"), *loc_cols)


def _merge(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Combine the entries of two levels with a sort-merge join."""
    n_suffixes = F.zeroifnull(older["n_suffixes"]) + F.zeroifnull(newer["n_suffixes"])
    loc_cols = (
        F.when(n_suffixes == 1, F.coalesce(older[name], newer[name])).alias(name)
        for name in _LOCATION_COLUMNS
    )
    joined = older.join(newer.hint("merge"), "head", "full")
    return joined.select("head", n_suffixes.alias("n_suffixes"), *loc_cols)
