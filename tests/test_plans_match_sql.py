"""Tests that every plan with reference SQL returns the same columns and rows as DuckDB."""

import importlib
import importlib.util

import pytest

from starsift.plans.catalog import PLANS
from starsift.session import using_settings
from tests.event_log import logged
from tests.support import assert_matches_sql

SLOW_OPERATORS = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)

# Together, these plans cover every code path that depends on table size.
SIZE_DEPENDENT = [
    "distinctive_business_terms",
    "lemma_gaps",
    "lemmatize_reviews",
    "concat_business_reviews",
    "rank_shift_without_deceptive",
    "review_drop_reasons",
    "reviewer_link_check",
    "reviewer_rings",
    "spread_deception_risk",
    "stream_monthly_ratings",
    "upsert_reviews",
]


def _get_reference_sql(plan):
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


REFERENCE_SQL = {
    name: sql for name, plan in PLANS.items() if (sql := _get_reference_sql(plan))
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    with logged(spark) as run:
        assert (
            assert_matches_sql(
                PLANS[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir
            )
            > 0
        )
    assert run.plans and not list(filter(run.count_nodes, SLOW_OPERATORS))


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_on_large_table_code_paths(spark, odd_dir, as_if_huge, name):
    assert_matches_sql(PLANS[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir)


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [("dashboard_extract", 2), ("review_tfidf", 1), ("unseen_token_rate", 1)],
)
def test_large_reviews_table_is_not_rescanned_per_join(
    spark, odd_dir, as_if_huge, name, n_scans
):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}), logged(
        spark
    ) as run:
        assert_matches_sql(PLANS[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir)
    assert run.count_nodes("FileScan", "/reviews.parquet") == n_scans


@pytest.mark.parametrize(
    "name",
    [
        "add_market_to_store",
        "area_rating_rollup",
        "bias_adjusted_ratings",
        "business_word_cloud",
        "dashboard_extract",
        "export_reviews_csv",
        "resume_incremental_load",
        "reviewer_rings",
        "stream_label_join",
        "stream_term_counts",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert (
        assert_matches_sql(
            PLANS[name](spark, empty_dir), REFERENCE_SQL[name], empty_dir
        )
        == 0
    )
