"""Tests for score propagation over a graph that is too large to broadcast."""

from collections import Counter

import pytest

from starsift.reports.known_deception import propagate_deception_risk
from starsift.session import BROADCAST_BYTES, ROWS_PER_TASK, using_settings
from tests.event_log import logged
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("rows_per_task", ["1000", "20"])
def test_task_count_is_based_on_edge_count(spark, rows_per_task):
    """Product 0 has 30 authors, so it is a hot key only with the smaller ``rows_per_task``."""
    rows = [(user, 0, 1.0) for user in range(30)] + [(0, 1, 0.0)]
    labelled = make_df(spark, "user_id bigint, prod_id bigint, label double", rows)
    n_shuffle_partitions = 10 * spark.sparkContext.defaultParallelism
    settings = {BROADCAST_BYTES: "-1", ROWS_PER_TASK: rows_per_task}
    settings["spark.sql.shuffle.partitions"] = str(n_shuffle_partitions)
    with using_settings(spark, settings), logged(spark) as run:
        risks = propagate_deception_risk(labelled, iterations=1).collect()
    expected = [
        ("product", 0, 30, 1 / 60),
        ("product", 1, 1, 0.5),
        ("user", 0, 2, 91 / 240),
    ]
    assert_same_rows(
        risks, expected + [("user", user, 1, 1 / 120) for user in range(1, 30)]
    )
    assert (
        max(Counter(task["Stage ID"] for task in run.tasks).values())
        < n_shuffle_partitions
    )
