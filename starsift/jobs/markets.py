"""Add a market to an existing store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.geography import Market
from starsift.operators.income import zip_income
from starsift.operators.restaurants import (
    select_open_restaurants,
    select_restaurant_reviews,
    restaurant_zip_codes,
)
from starsift.operators.rows import union_all
from starsift.scratch import materialize
from starsift.sources.store import KeyedTable, Store
from starsift.sources.tables import BUSINESS, INCOME, REVIEW

_COUNT_COLUMNS = ("n_added", "n_replaced", "n_untouched", "n_rows")


def add_market(
    store: Store,
    market: Market,
    areas: DataFrame,
    zip_codes: DataFrame,
    businesses: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Upsert the market's incomes, businesses and reviews, and count the rows by table and state.

    Each resulting row is counted as added, replaced or untouched; nothing is deleted. The job is
    idempotent: adding the same market again changes no data and counts all its rows as replaced.
    """
    incomes, income_counts = _upsert(
        store.table(INCOME), zip_income(areas, zip_codes, market=market)
    )
    restaurants, business_counts = _upsert(
        store.table(BUSINESS), select_open_restaurants(businesses, market)
    )
    market_reviews = select_restaurant_reviews(
        reviews, restaurant_zip_codes(restaurants, incomes)
    )
    _, review_counts = _upsert(store.table(REVIEW), market_reviews, by="business_id")
    business_states = store.read(BUSINESS).select(
        F.col("b_id").alias("business_id"), "state"
    )
    review_counts = review_counts.join(business_states, "business_id")
    counts_by_table = {
        INCOME.name: income_counts,
        BUSINESS.name: business_counts,
        REVIEW.name: review_counts,
    }
    all_counts = union_all(
        counts.select(
            F.upper("state").alias("state"),
            *_COUNT_COLUMNS,
            F.lit(name).alias("table_name"),
        )
        for name, counts in counts_by_table.items()
    )
    report = all_counts.groupBy("table_name", "state").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    return materialize(report, "market-report")


def _upsert(
    table: KeyedTable, updates: DataFrame, by: str = "state"
) -> tuple[DataFrame, DataFrame]:
    """Upsert ``updates``; return the written rows and the table's row counts grouped by ``by``."""
    key_cols = list(table.spec.key)
    existing_keys = table.read().select(*key_cols, F.lit(True).alias("earlier"))
    upserted = table.upsert(updates)
    existed = F.col("earlier").isNotNull()
    was_upserted = F.col("written").isNotNull()
    conditions = (
        was_upserted & ~existed,
        was_upserted & existed,
        ~was_upserted,
        F.lit(True),
    )
    counts = (
        table.read()
        .join(
            upserted.select(*key_cols, F.lit(True).alias("written")), key_cols, "left"
        )
        .join(existing_keys, key_cols, "left")
        .groupBy(by)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for condition, name in zip(conditions, _COUNT_COLUMNS, strict=True)
            )
        )
    )
    return upserted, counts
