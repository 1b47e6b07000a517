"""Migrate the four core tables to another store, which may use a different format."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import total
from starsift.operators.rows import union_all
from starsift.scratch import materialize
from starsift.session import run_concurrently
from starsift.sources.store import KeyedTable, Store
from starsift.sources.tables import CORE_TABLES

logger = logging.getLogger(__name__)


def migrate(source: Store, target: Store) -> DataFrame:
    """Upsert every table into ``target``, verify the copied rows, and profile the target columns.

    The source is never modified, and the job is safe to rerun or restart. It fails if the target
    format altered a value, and logs a warning for each all-null column.
    """
    copy_tasks = [
        partial(_copy_and_verify, source.read(spec), target.table(spec))
        for spec in CORE_TABLES
    ]
    run_concurrently(source.spark, copy_tasks)
    profiles = union_all(
        profile_columns(target.read(spec), spec.name) for spec in CORE_TABLES
    )
    profiles = materialize(profiles, "profiles")
    for null_column in profiles.filter("n_rows > 0 AND n_null = n_rows").collect():
        logger.warning(
            "%s.%s is null in every row",
            null_column.table_name,
            null_column.column_name,
        )
    return profiles


def profile_columns(rows: DataFrame, table_name: str) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus total code points for strings."""

    def build_profile(name: str, data_type: str) -> Column:
        n_chars = (
            total(F.length(name))
            if data_type == "string"
            else F.lit(None).cast("bigint")
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
            F.count_distinct(name).alias("n_distinct"),
            n_chars.alias("n_chars"),
        )

    profiles = F.array(*(build_profile(*column) for column in rows.dtypes))
    return rows.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _copy_and_verify(rows: DataFrame, table: KeyedTable) -> None:
    spec = table.spec
    table.upsert(rows)
    # Compare rows by digest to avoid shuffling text.
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest")
    mismatched = rows.select(*spec.key, digest).join(
        table.read().select(digest), "digest", "left_anti"
    )
    if example := mismatched.drop("digest").first():
        raise RuntimeError(
            f"the copy of {spec.name} differs from its source at {example.asDict()}"
        )
