"""Streaming review ingestion and feed health monitoring."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.joins import Lookup
from starsift.operators.restaurants import select_restaurant_reviews
from starsift.scratch import cached
from starsift.sources.feed import ARRIVAL_ORDER, validate_lines
from starsift.sources.records import ID_FIELDS, parse_lines
from starsift.sources.store import TableSpec
from starsift.sources.tables import REVIEW
from starsift.streaming.runner import StreamRunner

# Rows are versioned by arrival order, so a stale version read late cannot overwrite a newer one.
LIVE_REVIEW = replace(
    REVIEW,
    name="live_review",
    columns=f"{REVIEW.columns}, arrived_at timestamp_ntz, line_id bigint",
    version=ARRIVAL_ORDER,
)

QUARANTINE = TableSpec(
    "quarantine",
    "line_id bigint, arrived_at timestamp_ntz, kind string, reason string, line string",
    key=("line_id",),
)

FEED_HEALTH = TableSpec(
    "feed_health",
    "hour timestamp_ntz, kind string, n_lines bigint, n_rejected bigint, n_late bigint",
    key=("hour", "kind"),
)


def start_review_upserts(
    runner: StreamRunner, feed: DataFrame, zip_codes: DataFrame
) -> StreamingQuery:
    """Upsert incoming reviews of the restaurants in ``zip_codes`` and quarantine invalid lines."""
    reviews = runner.store.table(LIVE_REVIEW)
    quarantine = runner.store.table(QUARANTINE)
    restaurants = Lookup(zip_codes, "business_id")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(parse_lines(batch_df, "review")) as parsed_df:
            reviews.upsert(
                select_restaurant_reviews(
                    parsed_df.filter(F.isnull("reason")), restaurants
                )
            )
            quarantine.upsert(parsed_df.dropna(subset="reason"))

    return runner.each_batch(
        LIVE_REVIEW.name, feed.filter(F.col("kind") == "review"), upsert_batch
    )


def start_feed_health(
    runner: StreamRunner, feed: DataFrame, late_days: int = 7
) -> StreamingQuery:
    """Count lines, rejected lines and late reviews by arrival hour and kind.

    No watermark is set: lines may arrive in any order, and state grows by only three rows per hour.
    """
    day = F.col("arrived_at").cast("date")
    # Avoid date_trunc, which would convert through the session time zone.
    hour = day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("arrived_at"))
    counts = (
        validate_lines(feed.filter(F.col("kind").isin(*ID_FIELDS)))
        .groupBy(hour.alias("hour"), "kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("reason").alias("n_rejected"),
            F.count_if(F.datediff(day, "review_date") > late_days).alias("n_late"),
        )
    )
    return runner.keep_current(counts, FEED_HEALTH)
