"""Spark session defaults and the library's broadcast and task sizing settings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

BROADCAST_BYTES = "spark.starsift.broadcastBytes"
ROWS_PER_TASK = "spark.starsift.rowsPerTask"
TEXT_BYTES_PER_TASK = "spark.starsift.textBytesPerTask"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_CONCURRENT_JOBS = 12

_SESSION_DEFAULTS = {
    # Capturing Python call sites costs several extra JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let jobs with many small steps compile generated code quickly and reuse it from the cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def broadcast_bytes(spark: SparkSession, bounded: bool = False) -> int:
    """Return the broadcast threshold for lookup tables, in uncompressed bytes.

    Defaults to 32 MB unless the session sets ``BROADCAST_BYTES`` or Spark's
    ``autoBroadcastJoinThreshold``. Spark's threshold guards against tables that grow with the data,
    so it is ignored for a ``bounded`` table, such as a dictionary.
    """
    default = 32 * 1024 * 1024
    if (
        not bounded
        and spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None
    ):
        default = (
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
    return int(spark.conf.get(BROADCAST_BYTES, str(default)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed join key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def get_text_bytes_per_task(spark: SparkSession) -> int:
    """Return the bytes of text to tokenize per task: uncompressed if measured, else compressed."""
    return int(spark.conf.get(TEXT_BYTES_PER_TASK, str(4 * 1024 * 1024)))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to make use of idle cores.

    Waits for all jobs to finish, then returns their results in submission order or raises the
    first error in that order.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
