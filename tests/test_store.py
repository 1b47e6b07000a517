"""Tests for keyed tables: upserts, failed writes and compaction."""

import gzip
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starsift.sources import store as store_module
from starsift.sources.store import Store, TableSpec
from tests.event_log import logged
from tests.support import make_df, get_executed_plan, collect_sorted_rows

PLAIN_SPEC = TableSpec("plain", "id string, n bigint", key=("id",))
VERSIONED_SPEC = replace(PLAIN_SPEC, version=("n",))
ADDITIVE_SPEC = replace(PLAIN_SPEC, additive=True)


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, PLAIN_SPEC.columns, rows)


def test_new_table_is_empty_with_declared_schema(store):
    table = store.table(PLAIN_SPEC)
    assert table.is_new()
    assert table.read().dtypes == [("id", "string"), ("n", "bigint")]
    assert collect_sorted_rows(table.read()) == []


def test_reopening_table_preserves_rows_and_validates_schema(store, batch):
    store.table(PLAIN_SPEC).upsert(batch(("a", 1)))
    assert collect_sorted_rows(store.table(PLAIN_SPEC).read()) == [("a", 1)]
    with pytest.raises(ValueError, match="holds"):
        store.table(replace(PLAIN_SPEC, columns="id string, n string"))


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read(PLAIN_SPEC)


def test_upsert_replaces_whole_rows_and_preserves_earlier_snapshots(store, batch):
    table = store.table(PLAIN_SPEC)
    table.upsert(batch(("a", 3), ("b", 2)))
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(batch(("a", None), ("c", 1), ("c", 1)))
        assert collect_sorted_rows(table.read()) == [("a", None), ("b", 2), ("c", 1)]
    assert collect_sorted_rows(snapshot_df) == [("a", 3), ("b", 2)]


def test_columns_are_matched_by_name_and_cast(spark, store):
    source_df = make_df(spark, "at int, n int, id int", [(2, 10, 1), (1, 20, 1)])
    store.table(PLAIN_SPEC).upsert(source_df, latest_by=["at"])
    assert collect_sorted_rows(store.read(PLAIN_SPEC)) == [("1", 10)]


def test_unsplittable_file_is_repartitioned_evenly(spark, store, tmp_path, as_if_huge):
    gzip_path = tmp_path / "rows.csv.gz"
    gzip_path.write_bytes(
        gzip.compress("".join(f"{n},1\n" for n in range(4000)).encode())
    )
    store.table(PLAIN_SPEC).upsert(
        spark.read.csv(str(gzip_path), schema=PLAIN_SPEC.columns)
    )
    row_counts = [
        spark.read.parquet(file).count() for file in store.read(PLAIN_SPEC).inputFiles()
    ]
    assert row_counts == pytest.approx([1000] * 4, rel=0.1)


def test_failed_write_leaves_rows_and_progress_unchanged(store, batch):
    table = store.table(PLAIN_SPEC)
    table.upsert(batch(("a", 1)), progress="first")
    with pytest.raises(PySparkException, match="cannot store a null id"):
        table.upsert(batch(("a", 2), (None, 3)).repartition(2), progress="second")
    assert (collect_sorted_rows(table.read()), table.progress()) == (
        [("a", 1)],
        "first",
    )


def test_unique_upsert_skips_shuffle_but_rejects_null_keys(spark, store, batch):
    table = store.table(ADDITIVE_SPEC)
    with logged(spark) as event_log:
        table.upsert(batch(("a", 1), ("b", None)), unique=True)
        table.upsert(batch(("a", 2)), unique=True)
    assert event_log.bytes_shuffled() == 0
    with pytest.raises(PySparkException, match="cannot store a null id"):
        table.upsert(batch((None, 3)), unique=True)
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", None)]


def test_write_without_success_marker_is_ignored(store, batch):
    table = store.table(PLAIN_SPEC)
    table.upsert(batch(("a", 1)))
    table.upsert(batch(("a", 2)))
    uncommitted_dir = max(Path(store.path(PLAIN_SPEC.name)).glob("0*"))
    (uncommitted_dir / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(batch(("b", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]
    assert table.superseded() == [str(uncommitted_dir)]


@pytest.mark.parametrize("huge", [False, True], ids=["small", "huge"])
@pytest.mark.parametrize(
    "spec",
    [PLAIN_SPEC, VERSIONED_SPEC, ADDITIVE_SPEC],
    ids=["plain", "versioned", "sums"],
)
def test_random_upserts_match_reference_dict(
    request, monkeypatch, store, batch, spec, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(store_module, "MAX_COMMITS", 3)
    rng = random.Random(4)
    table = store.table(spec)
    expected = Counter()
    for batch_id in range(6):
        rows = [(key, rng.randrange(100)) for key in rng.sample("abcdefgh", 4)]
        table.upsert(batch(*rows), progress=str(batch_id))
        for key, n in rows:
            merged = {
                PLAIN_SPEC: n,
                VERSIONED_SPEC: max(n, expected[key]),
                ADDITIVE_SPEC: n + expected[key],
            }
            expected[key] = merged[spec]
        assert table.progress() == str(batch_id)
    assert table.superseded()
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(table.lookup(batch(("a", 0), ("a", 0), ("z", 0)))) == [
        ("a", expected["a"])
    ]


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(spark, store, batch):
    table = store.table(PLAIN_SPEC)
    table.upsert(spark.range(20_000).withColumn("n", F.xxhash64("id")))
    base_files = set(table.read().inputFiles())
    table.upsert(batch(("1", 1)))
    table.upsert(batch(("1", 2), ("new", 3)))
    table.compact(full=False)
    assert base_files < set(table.read().inputFiles())
    assert "SortMergeJoin" not in get_executed_plan(table.read())
    rows = collect_sorted_rows(table.read())
    table.compact()
    assert not base_files & set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == rows
    assert len(rows) == 20_001
    assert ("1", 2) in rows


def test_full_reload_supersedes_earlier_commits(store, batch):
    table = store.table(PLAIN_SPEC)
    table.upsert(batch(("a", 1), ("b", 2)), progress="first")
    reloaded_df = table.upsert(batch(("a", 3), ("b", 4)))
    assert sorted(table.read().inputFiles()) == sorted(reloaded_df.inputFiles())
    assert len(table.superseded()) == 1 and table.progress() == "first"
    table.upsert(batch(("c", 5)))
    table.compact()
    assert len(table.superseded()) == 3


def test_filter_is_pushed_down_to_all_scans_of_non_key_columns(store, batch):
    table = store.table(PLAIN_SPEC)
    for rows in [
        [("a", 1), ("b", 1), ("c", 1)],
        [("a", 2), ("d", 1)],
        [("b", 2), ("d", 2)],
    ]:
        table.upsert(batch(*rows))
    filtered_df = table.read().filter("n = 1")
    scans = [
        line
        for line in get_executed_plan(filtered_df).splitlines()
        if "n:bigint" in line
    ]
    assert len(scans) == 3 and all("EqualTo(n,1)" in scan for scan in scans)
    assert collect_sorted_rows(filtered_df) == [("c", 1)]


def test_retention_limits_commit_dirs_and_preserves_earlier_runs(
    spark, tmp_path, batch
):
    Store(spark, str(tmp_path)).table(ADDITIVE_SPEC).upsert(batch(("a", 1)))
    (previous_run_dir,) = tmp_path.glob("plain/0*")
    table = Store(spark, str(tmp_path), keep_superseded=3).table(ADDITIVE_SPEC)
    for _ in range(50):
        table.upsert(batch(("a", 1)))
    assert collect_sorted_rows(table.read()) == [("a", 51)]
    assert previous_run_dir.exists() and len(list(tmp_path.glob("plain/0*"))) <= 12


def test_small_lookup_skips_most_rows_of_large_table_sorted_by_key(spark, store, batch):
    table = store.table(replace(VERSIONED_SPEC, sort_by=("id",)))
    table.upsert(spark.range(400_000).withColumn("n", F.col("id")))
    lookup_rows = [(str(n), n) for n in range(0, 400_000, 40_000)]
    with logged(spark) as event_log:
        assert collect_sorted_rows(table.lookup(batch(*lookup_rows))) == sorted(
            lookup_rows
        )
    assert event_log.rows_read() < 15_000


def test_store_persists_format_and_applies_write_options(spark, tmp_path, batch):
    Store(spark, str(tmp_path), "orc", {"compression": "zlib"}).table(
        PLAIN_SPEC
    ).upsert(batch(("a", 1)))
    df = Store(spark, str(tmp_path)).read(PLAIN_SPEC)
    assert collect_sorted_rows(df) == [("a", 1)] and df.inputFiles()[0].endswith(
        ".zlib.orc"
    )
    with pytest.raises(ValueError, match="holds orc"):
        Store(spark, str(tmp_path), "parquet")
