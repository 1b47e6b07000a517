"""Tests for the storage location and lifecycle of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starsift import scratch
from starsift.session import run_concurrently, using_settings


def make_fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_checkpoint_root_is_read_from_session_config():
    assert (
        scratch.get_checkpoint_root(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_missing_checkpoint_dir_raises_on_cluster(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_root(make_fake_session(master))


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.short_lived_scratch():
        inner_path = Path(
            urlparse(scratch.materialize(outer_df, "passing").inputFiles()[0]).path
        )
        assert inner_path.exists()
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), using_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_preserves_result_order(spark):
    assert run_concurrently(spark, (spark.range(n).count for n in (5, 1, 3))) == [
        5,
        1,
        3,
    ]
