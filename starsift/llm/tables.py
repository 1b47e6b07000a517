"""Keys, intermediate tables and result columns, as all the corpus operators use them."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import HotKeys, Lookup
from starsift.scratch import scratch_path, short_lived_scratch
from starsift.session import using_settings

# Once a table is written, nothing reads the shuffles behind it again.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
}


def text_or_empty(text: str) -> Column:
    """A text column with null read as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def digest(value: Column) -> Column:
    """A 128-bit fingerprint of a string or binary value, which stands in for it in comparisons."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key(id_column: str, text: str) -> Column:
    """A key that is never null and is equal only for rows that agree in both id and text."""
    return digest(
        F.concat(F.xxhash64(id_column).cast("string"), F.lit(":"), text_or_empty(text))
    )


def typed_literal(value: object, data_type: str) -> Column:
    """A nested Python value as one literal, however many elements it has."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into the cluster's shared folder and return a scan of them."""
    return write_table(rows, scratch_path(rows.sparkSession, label))


def pinned(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step on a table pin its result, and remove the tables that it pinned on the way."""

    @wraps(step)
    def run(rows: DataFrame, *args: object, **options: object) -> DataFrame:
        path = scratch_path(rows.sparkSession, step.__name__.strip("_"))
        with short_lived_scratch():
            return write_table(step(rows, *args, **options), path)

    return run


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new, tightly compressed table, free the shuffles that fed it, and read it back."""
    with using_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shuffled_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrower table that grows with the corpus, and so is not broadcast at any size.

    The key should be spread evenly. A rare pile of repeated rows is left to Spark's adaptive split.
    """
    return rows.join(other.hint("shuffle_hash"), key, how)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """As :func:`shuffled_join`, for a key whose hot values in ``rows`` must be split."""
    return Lookup(other, key, large=True).join(rows, how, hot)


def join_on_key(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    how: str = "left",
    join: Callable[..., DataFrame] = shuffled_join,
) -> DataFrame:
    """Join ``docs`` to ``results`` where the expression ``key`` equals their column ``key``.

    The caller's columns pass through under neutral names, so they may be called anything. One that
    is named like a result column is replaced by it.
    """
    neutral = [f"_{place}" for place in range(len(docs.columns))]
    joined = join(docs.select("*", key).toDF(*neutral, "key"), results, "key", how)
    added = [
        name for name in results.columns if name != "key" and name in joined.columns
    ]
    replaced = {name.lower() for name in added}
    own = zip(neutral, docs.columns, strict=True)
    kept = (
        F.col(stand_in).alias(name)
        for stand_in, name in own
        if name.lower() not in replaced
    )
    return joined.select(*kept, *added)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name
