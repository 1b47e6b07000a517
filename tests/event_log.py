"""Capture executed plans and task metrics from a Spark event log scoped to a block of code."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class Run:
    """Task-end events and the final plan of every query, including materialized intermediates."""

    def __init__(self):
        self.plans: dict[int, dict] = {}
        self.tasks: list[dict] = []

    def count_nodes(self, *substrings: str) -> int:
        """Count the executed plan nodes whose description contains all of ``substrings``."""

        def count(node: dict) -> int:
            description = node["simpleString"] + node["metadata"].get("Location", "")
            children = [] if node["nodeName"].startswith("Reused") else node["children"]
            return all(text in description for text in substrings) + sum(
                map(count, children)
            )

        return sum(map(count, self.plans.values()))

    def rows_read(self) -> int:
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"] for task in self.tasks
        )

    def bytes_shuffled(self) -> int:
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in self.tasks
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)

    def bytes_spilled(self) -> int:
        return sum(task["Task Metrics"]["Disk Bytes Spilled"] for task in self.tasks)

    def most_rows_written_by_a_task(self) -> int:
        return max(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            + metrics["Output Metrics"]["Records Written"]
            for metrics in (task["Task Metrics"] for task in self.tasks)
        )


@contextmanager
def logged(spark: SparkSession) -> Iterator[Run]:
    """Capture Spark events within a ``with`` block. The yielded ``Run`` is populated on exit."""
    jvm, sc, run = spark._jvm, spark._jsc.sc(), Run()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield run
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_text().splitlines()):
            if "sparkPlanInfo" in event:
                run.plans[event["executionId"]] = event["sparkPlanInfo"]
            elif "Task Metrics" in event:
                run.tasks.append(event)
