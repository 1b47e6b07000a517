"""Unfiltered mirrors of the three dumps, updated incrementally from the feed, with a daily ledger.

The feed is applied in steps of whole arrival days. Each step writes the ledger before the three
tables, because distinguishing inserts from replacements requires their previous state. All four
writes commit the step's last day as their watermark, so a restart performs only the missing
writes and produces the same ledger as an uninterrupted run.

Lines can still arrive after their day is committed. Each run detects them by comparing line counts,
applies them and corrects the ledger.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.rows import union_all
from starsift.scratch import materialize
from starsift.session import run_concurrently
from starsift.sources.feed import ARRIVAL_ORDER, validate_lines, read_records
from starsift.sources.records import ID_FIELDS, SIGNUP_FIELD
from starsift.sources.store import KeyedTable, Store, TableSpec

logger = logging.getLogger(__name__)

MIRRORS = {
    "review": TableSpec(
        "all_reviews",
        "review_id string, business_id string, user_id string, text string, stars int, date date",
        key=("review_id",),
    ),
    "business": TableSpec(
        "all_businesses",
        "business_id string, name string, city string, state string, postal_code string, "
        "latitude double, longitude double, stars double, review_count bigint, is_open int, "
        "categories string, price_raw string",
        key=("business_id",),
    ),
    "user": TableSpec(
        "all_users",
        "user_id string, average_stars double, review_count bigint, member_since date",
        key=("user_id",),
    ),
}

LEDGER = TableSpec(
    "feed_ledger",
    "day date, kind string, n_lines bigint, n_rejected bigint, n_inserted bigint, "
    "n_replaced bigint",
    key=("day", "kind"),
)


def bootstrap_mirrors(
    store: Store, reviews: DataFrame, businesses: DataFrame, users: DataFrame
) -> None:
    """Load each mirror table from its dump, skipping tables that are already initialized."""
    dumps = {"review": reviews, "business": businesses, "user": users}
    tables = {kind: store.table(spec) for kind, spec in MIRRORS.items()}
    load_tasks = (
        partial(table.upsert, dumps[kind])
        for kind, table in tables.items()
        if table.is_new()
    )
    run_concurrently(store.spark, load_tasks)


def apply_feed(
    store: Store,
    feed: DataFrame,
    through: date | None = None,
    days_per_step: int = 7,
    max_steps: int | None = None,
    signup_field: str = SIGNUP_FIELD,
) -> None:
    """Apply the arrival days that are not in the ledger yet, in at most ``max_steps`` steps.

    Late lines trigger a replay from their day onward, so on a live feed ``through`` should be a
    completed day. If a replay is interrupted, a late insert may be recorded as a replacement.
    """
    lines = feed.filter(F.col("kind").isin(*MIRRORS))
    ledger = store.table(LEDGER)
    tables = {kind: store.table(spec) for kind, spec in MIRRORS.items()}

    def upsert_range(kind: str, after: date | None, last_day: date) -> None:
        records = read_records(
            _filter_by_arrival_date(lines, after, last_day), kind, signup_field
        )
        tables[kind].upsert(
            records, latest_by=ARRIVAL_ORDER, progress=last_day.isoformat()
        )

    def sync_table(kind: str, last_day: date) -> None:
        if (table_watermark := _get_watermark_date(tables[kind])) != last_day:
            upsert_range(kind, table_watermark, last_day)

    def sync_all_tables(last_day: date) -> None:
        run_concurrently(
            store.spark, (partial(sync_table, kind, last_day) for kind in tables)
        )

    if watermark := _get_watermark_date(ledger):
        sync_all_tables(watermark)
        if late_day := _first_late_day(
            _filter_by_arrival_date(lines, None, watermark), ledger
        ):
            logger.warning(
                "lines of %s came after it was booked, and are applied now", late_day
            )
            replay_after = late_day - timedelta(days=1)
            recounted = _build_ledger_entries(
                _filter_by_arrival_date(lines, replay_after, watermark), tables
            )
            corrected = materialize(
                _restore_insert_counts(recounted, ledger), "corrections"
            )
            run_concurrently(
                store.spark,
                (
                    partial(upsert_range, kind, replay_after, watermark)
                    for kind in tables
                ),
            )
            ledger.upsert(corrected)
    pending = (
        _filter_by_arrival_date(lines, watermark, through)
        .select(F.to_date("arrived_at"))
        .distinct()
    )
    days = sorted(day for (day,) in pending.collect())
    for *_, last_day in islice(batched(days, days_per_step), max_steps):
        entries = _build_ledger_entries(
            _filter_by_arrival_date(lines, _get_watermark_date(ledger), last_day),
            tables,
        )
        ledger.upsert(entries, progress=last_day.isoformat())
        sync_all_tables(last_day)


def _get_watermark_date(table: KeyedTable) -> date | None:
    watermark = table.progress()
    return date.fromisoformat(watermark) if watermark else None


def _filter_by_arrival_date(
    lines: DataFrame, after: date | None, through: date | None
) -> DataFrame:
    day = F.col("arrived_at").cast("date")
    if after:
        lines = lines.filter(day > after.isoformat())
    if through:
        lines = lines.filter(day <= through.isoformat())
    return lines


def _first_late_day(lines: DataFrame, ledger: KeyedTable) -> date | None:
    """Return the earliest day whose line count for any kind exceeds the count in the ledger."""
    counts = lines.groupBy(
        F.col("arrived_at").cast("date").alias("day"), "kind"
    ).count()
    joined = counts.join(ledger.read(), ["day", "kind"], "left")
    return (
        joined.filter(F.col("count") > F.zeroifnull("n_lines"))
        .agg(F.min("day"))
        .first()[0]
    )


def _restore_insert_counts(recounted: DataFrame, ledger: KeyedTable) -> DataFrame:
    """Restore previously recorded inserts, which a recount misclassifies as replacements."""
    recorded = ledger.read().select(
        "day", "kind", F.col("n_inserted").alias("n_booked")
    )
    prior_inserts = F.zeroifnull("n_booked")
    return recounted.join(recorded, ["day", "kind"], "left").withColumns(
        {
            "n_inserted": F.col("n_inserted") + prior_inserts,
            "n_replaced": F.col("n_replaced") - prior_inserts,
        }
    )


def _build_ledger_entries(lines: DataFrame, tables: dict[str, KeyedTable]) -> DataFrame:
    """Count total, rejected, inserted and replaced lines per day and kind.

    The first record for an id not yet in its table is an insert. All other valid records are
    replacements.
    """
    day = F.col("arrived_at").cast("date").alias("day")
    feed_ids = materialize(
        validate_lines(lines).select(day, "kind", "record_id"), "feed-ids"
    )
    existing_ids = union_all(
        table.lookup(
            feed_ids.filter(F.col("kind") == kind).select(
                F.col("record_id").alias(ID_FIELDS[kind])
            )
        ).select(F.lit(kind).alias("kind"), F.col(ID_FIELDS[kind]).alias("record_id"))
        for kind, table in tables.items()
    )
    inserts = (
        feed_ids.dropna(subset="record_id")
        .groupBy("kind", "record_id")
        .agg(F.min("day").alias("day"))
        .join(existing_ids, ["kind", "record_id"], "left_anti")
        .groupBy("day", "kind")
        .agg(F.count("*").alias("n_inserted"))
    )
    return (
        feed_ids.groupBy("day", "kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("record_id")).alias("n_rejected"),
        )
        .join(inserts, ["day", "kind"], "left")
        .fillna({"n_inserted": 0})
        .withColumn(
            "n_replaced", F.col("n_lines") - F.col("n_rejected") - F.col("n_inserted")
        )
    )
