"""Merge-on-read keyed tables on plain files, with upsert cost proportional to the incoming rows.

Each upsert writes a new numbered directory under its table, and is committed once Spark writes its
``_SUCCESS`` marker. Partial writes are therefore never visible, and nothing is modified in place.
On read, later commits override earlier ones by key. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starsift.folders import Folder, NewFolder
from starsift.operators.rows import last_per_key, deduplicate_by_key, union_all
from starsift.operators.sizing import broadcast_if_small, fits_broadcast

# An upsert triggers compaction once a read would have to merge more commits than this.
MAX_COMMITS = 12

# Compaction skips the base (oldest) commit until the later deltas reach this fraction of its size.
REWRITE_SHARE = 0.25

# An upsert also triggers compaction once the deltas reach this multiple of the base commit's size.
MAX_GROWTH = 3

# Lookups of up to this many keys use predicate pushdown to skip pages that cannot match.
MAX_POINT_LOOKUPS = 1000

KEEP_SUPERSEDED = 100

_DEFINITION_FILE = "_definition.json"
_FORMAT_FILE = "_format"
_HAS_EVERY_KEY = "_WHOLE"
_SMALL_PAGES = {"parquet.page.row.count.limit": "1000", "orc.row.index.stride": "1000"}
_COMMIT_NAME = re.compile(r"(?P<number>\d+)_(?P<oldest>\d+)(?:_(?P<progress>[\w-]+))?")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key.

    On a key conflict, the row with the highest ``version`` columns is kept, or the last one written
    if there are none. An ``additive`` table sums the values instead. Files are sorted by
    ``sort_by`` to enable data skipping. If ``sort_by`` is the key, files are also range-partitioned
    by it, so small lookups scan little data even on a very large table.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    additive: bool = False
    sort_by: tuple[str, ...] = ()

    @classmethod
    def stored_in(cls, folder: Folder) -> TableSpec:
        """Load the spec that the table in ``folder`` was created with."""
        fields = json.loads(folder.read_note(_DEFINITION_FILE)).items()
        return cls(
            **{name: tuple(v) if isinstance(v, list) else v for name, v in fields}
        )


@dataclass(frozen=True)
class _Commit:
    """A commit directory covering all writes numbered from ``oldest`` to ``number``."""

    number: int
    oldest: int
    progress: str | None

    @property
    def name(self) -> str:
        commit_range = f"{self.number:010d}_{self.oldest:010d}"
        return (
            commit_range if self.progress is None else f"{commit_range}_{self.progress}"
        )


class Store:
    """A directory of keyed tables, accessed by name.

    ``file_format`` is any Spark file format, and ``options`` are passed to its reader and writer.
    The format is persisted when the store is created and defaults to Parquet.

    Each table instance cleans up only the superseded commits it wrote itself. It retains the
    latest ``keep_superseded`` for in-flight reads and deletes the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str | None = None,
        options: Mapping[str, str] | None = None,
        keep_superseded: int = KEEP_SUPERSEDED,
    ):
        self.spark = spark
        self.options = dict(options or {})
        self.keep_superseded = keep_superseded
        self._folder = Folder(spark, path)
        self.file_format = file_format or "parquet"
        if (self._folder / _FORMAT_FILE).exists():
            self.file_format = self._folder.read_note(_FORMAT_FILE)
        if file_format not in (None, self.file_format):
            raise ValueError(
                f"{path} holds {self.file_format} tables, not {file_format}"
            )

    def path(self, name: str) -> str:
        """Return the path of a table or other artifact in this store."""
        return f"{self._folder.path}/{name}"

    def table(self, spec: TableSpec) -> KeyedTable:
        """Open a table, creating it and the store if absent. Existing rows are kept."""
        if not (self._folder / _FORMAT_FILE).exists():
            self._folder.make().write_note(_FORMAT_FILE, self.file_format)
        return KeyedTable(self, spec)

    def tables(self) -> list[KeyedTable]:
        """List all tables in this store."""
        folders = (self._folder / name for name in self._folder.names())
        table_folders = (
            folder for folder in folders if (folder / _DEFINITION_FILE).exists()
        )
        return [
            KeyedTable(self, TableSpec.stored_in(folder)) for folder in table_folders
        ]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table, which must already exist."""
        if not (self._folder / spec.name).exists():
            raise FileNotFoundError(f"no table {spec.name!r} in {self._folder.path}")
        return self.table(spec).read()


class KeyedTable:
    """A table with at most one row per key. Open one with :meth:`Store.table`."""

    def __init__(self, store: Store, spec: TableSpec):
        self.spec = spec
        self._store = store
        self._folder = folder = Folder(store.spark, store.path(spec.name))
        self._written: dict[_Commit, NewFolder] = {}
        self._key = list(spec.key)
        self._schema = StructType.fromDDL(spec.columns)
        if not (folder / _DEFINITION_FILE).exists():
            folder.make().write_note(_DEFINITION_FILE, json.dumps(asdict(spec)))
        elif (stored_spec := TableSpec.stored_in(folder)) != spec:
            raise ValueError(f"{folder.path} holds {stored_spec}, not {spec}")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._merge(self._live_commits())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys``. Only those rows are merged."""
        unique_keys = keys.select(*self._key).distinct()
        df = self._scan(self._live_commits())
        if self.spec.sort_by == self.spec.key:
            key_prefixes = [row[0] for row in unique_keys.take(MAX_POINT_LOOKUPS + 1)]
            if len(key_prefixes) <= MAX_POINT_LOOKUPS:
                # IN lists of up to ten values are pushed down as equalities, longer ones as ranges.
                filters = (
                    F.col(self._key[0]).isin(*chunk)
                    for chunk in batched(key_prefixes, 10)
                )
                df = df.filter(reduce(or_, filters, F.lit(False)))
        return self._settle(
            df.join(broadcast_if_small(unique_keys), self._key, "left_semi")
        )

    def is_new(self) -> bool:
        """Return whether the table has no completed commits."""
        return not self._live_commits()

    def upsert(
        self,
        df: DataFrame,
        latest_by: Sequence[str] = (),
        progress: str | None = None,
        unique: bool = False,
    ) -> DataFrame:
        """Merge ``df`` into the table by key according to its spec, and return the rows written.

        Null keys raise an error. Columns are matched by name and cast to the table's schema. ``df``
        is deduplicated by key, keeping the row with the highest ``latest_by``; the same shuffle
        distributes rows evenly across files. Set ``unique`` to skip this step if keys are known to
        be unique. ``progress`` is a marker committed atomically with the rows, which tells a
        restarted job where to resume.
        """
        order_by = latest_by or self.spec.version
        extra_columns = (name for name in order_by if name not in self._schema.names)
        conformed_df = df.select(*map(self._conform, self._schema), *extra_columns)
        combined_df = conformed_df if unique else self._combine(conformed_df, order_by)
        commit = self._commit(combined_df, progress or self.progress())
        self._tidy_up()
        return self._merge([commit])

    def progress(self) -> str | None:
        """Return the latest progress marker passed to :meth:`upsert`, if any."""
        markers = [
            commit.progress for commit in self._live_commits() if commit.progress
        ]
        return markers[-1] if markers else None

    def compact(self, full: bool = True) -> None:
        """Merge commits into one to reduce read amplification. Table contents are unchanged.

        Unless ``full`` is set, the base commit is not rewritten for relatively small deltas.
        """
        commits, start_number = self._live_commits(), 1
        if not full and len(commits) > 1:
            base_size, *delta_sizes = self._sizes(commits)
            if sum(delta_sizes) < REWRITE_SHARE * base_size:
                commits, start_number = commits[1:], commits[1].oldest
        if len(commits) > 1:
            self._commit(self._merge(commits), self.progress(), oldest=start_number)

    def superseded(self) -> list[str]:
        """List superseded commit directories, which can be deleted once in-flight reads finish."""
        live = self._live_commits()
        latest_number = live[-1].number if live else 0
        superseded = (
            c for c in self._all_commits() if c.number < latest_number and c not in live
        )
        return [f"{self._folder.path}/{commit.name}" for commit in superseded]

    def _conform(self, field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if field.name in self._key:
            null_error = F.raise_error(
                f"table {self.spec.name} cannot store a null {field.name}"
            )
            value = F.coalesce(value, null_error)
        return value.alias(field.name)

    def _commit(
        self, df: DataFrame, progress: str | None, oldest: int | None = None
    ) -> _Commit:
        number = max((commit.number for commit in self._all_commits()), default=0) + 1
        commit = _Commit(number, oldest or number, progress)
        if not _COMMIT_NAME.fullmatch(commit.name):
            raise ValueError(
                f"a progress mark takes letters, digits and dashes: {progress!r}"
            )
        output_df = df.select(*self._schema.names)
        options = self._store.options
        if self.spec.sort_by == self.spec.key:
            output_df = output_df.orderBy(*self._key)
            options = _SMALL_PAGES | options
        elif self.spec.sort_by:
            output_df = output_df.sortWithinPartitions(*self.spec.sort_by)
        folder = NewFolder(self._folder.spark, f"{self._folder.path}/{commit.name}")
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**options).save(folder.path, self._store.file_format)
        self._written[commit] = folder
        return commit

    def _tidy_up(self) -> None:
        """Expire this run's oldest superseded commits, then mark a reload or compact if needed."""
        commits = self._live_commits()
        superseded = [commit for commit in self._written if commit not in commits]
        for commit in superseded[
            : max(len(superseded) - self._store.keep_superseded, 0)
        ]:
            self._written.pop(commit).discard()
        base_size, *delta_sizes = self._sizes(commits)
        if (
            delta_sizes
            and delta_sizes[-1] >= (1 - REWRITE_SHARE) * base_size
            and self._is_reload(commits)
        ):
            (self._folder / commits[-1].name).write_note(_HAS_EVERY_KEY, "")
        elif len(commits) > MAX_COMMITS or (
            len(delta_sizes) > 1 and sum(delta_sizes) >= MAX_GROWTH * base_size
        ):
            self.compact(full=False)

    def _is_reload(self, commits: list[_Commit]) -> bool:
        """Return whether the latest commit replaces every earlier row. Reads only key columns."""
        if self.spec.version or self.spec.additive:
            return False
        previous_df = self._scan(commits[:-1])
        latest_df = self._scan(commits[-1:])
        return previous_df.join(latest_df, self._key, "left_anti").isEmpty()

    def _sizes(self, commits: list[_Commit]) -> list[int]:
        return [(self._folder / commit.name).size() for commit in commits]

    def _all_commits(self) -> list[_Commit]:
        matches = filter(None, map(_COMMIT_NAME.fullmatch, self._folder.names()))
        return [
            _Commit(int(m["number"]), int(m["oldest"]), m["progress"]) for m in matches
        ]

    def _live_commits(self) -> list[_Commit]:
        """Return completed commits not superseded by a compaction or reload, oldest first."""
        live: list[_Commit] = []
        for commit in reversed(self._all_commits()):
            is_compacted = live and commit.number >= live[-1].oldest
            if not is_compacted and (self._folder / f"{commit.name}/_SUCCESS").exists():
                live.append(commit)
                if (self._folder / f"{commit.name}/{_HAS_EVERY_KEY}").exists():
                    break
        return live[::-1]

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        spark = self._folder.spark
        if not commits:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return spark.range(0).select(*nulls, F.lit(0).alias("_commit"))
        return union_all(
            spark.read.schema(self._schema)
            .options(**self._store.options)
            .load(f"{self._folder.path}/{commit.name}", self._store.file_format)
            .withColumn("_commit", F.lit(commit.number))
            for commit in commits
        )

    def _combine(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Reduce ``df`` to one row per key: sum for additive tables, otherwise deduplicate."""
        if self.spec.additive:
            sums = (
                F.sum(name).alias(name)
                for name in self._schema.names
                if name not in self._key
            )
            return df.groupBy(*self._key).agg(*sums)
        return (
            last_per_key(df, self._key, order_by)
            if order_by
            else deduplicate_by_key(df, self._key)
        )

    def _settle(self, df: DataFrame) -> DataFrame:
        return self._combine(df, [*self.spec.version, "_commit"]).select(
            *self._schema.names
        )

    def _merge(self, commits: list[_Commit]) -> DataFrame:
        """Merge commits by key. Keys must be unique within each commit."""
        base_df = self._scan(commits[:1])
        if len(commits) <= 1:
            return base_df.drop("_commit")
        delta_df = self._scan(commits[1:])
        if not (self.spec.version or self.spec.additive):
            # Drop overwritten rows with an anti join so filters push down to every full-width scan.
            delta_keys = broadcast_if_small(
                delta_df.select(*self._key, "_commit")
            ).alias("later")
            same_key = [F.expr(f"own.{name} = later.{name}") for name in self._key]
            join_cond = [*same_key, F.expr("own._commit < later._commit")]
            live_df = (
                self._scan(commits[:-1])
                .alias("own")
                .join(delta_keys, join_cond, "left_anti")
            )
            return live_df.unionByName(self._scan(commits[-1:])).drop("_commit")
        # Matching base rows still affect the result. Isolating them only helps if no shuffle occurs.
        if not fits_broadcast(delta_df.select(*self._key)):
            return self._settle(base_df.unionByName(delta_df))
        delta_keys = F.broadcast(delta_df.select(*self._key))
        delta_df = delta_df.unionByName(
            base_df.join(delta_keys, self._key, "left_semi")
        )
        unchanged_df = base_df.join(delta_keys, self._key, "left_anti").select(
            *self._schema.names
        )
        return unchanged_df.unionByName(self._settle(delta_df))
