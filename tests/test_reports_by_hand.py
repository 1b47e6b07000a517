"""Tests for each report against hand-computed results on a small dataset."""

from datetime import date

import pytest

from starsift.plans.catalog import PLANS
from starsift.plans.dataset import Dataset
from starsift.reports import behaviour, known_deception, ratings, verdicts
from tests.odd_data import write_dataset
from tests.support import assert_same_rows, make_feed_row, make_df

JAN = date(2017, 1, 1)
FEB = date(2017, 2, 1)
NEXT_JAN = date(2018, 1, 1)
DAY = date(2014, 1, 1)
DAY_AFTER = date(2014, 1, 2)

# Distance spanned by 0.01 degrees of latitude.
STEP_KM = 1.1119492664455874


def _make_business(
    key, state, postal_code, categories, price=None, latitude=None, is_open=1, stars=3.0
):
    location = ("Town", state, postal_code, latitude, 0.0)
    return (
        key,
        key.upper(),
        *location,
        stars,
        20,
        is_open,
        categories,
        {"restaurantspricerange2": price},
    )


TABLES = {
    "businesses": [
        _make_business(
            "a", "WI", "1", "Restaurants, Thai", "1", latitude=0.0, stars=4.5
        ),
        _make_business("b", "WI", "2", "Restaurants", "2", latitude=0.01),
        _make_business("c", "WI", "3", "Restaurants", latitude=5.0),
        _make_business("shut", "WI", "1", "Restaurants", is_open=0),
        _make_business("far", "VT", "4", "Restaurants, Food"),
        _make_business("shop", "WI", "1", "restaurants"),
    ],
    "reviews": [
        ("r1", "a", "ann", "", 5, JAN),
        ("r1", "a", "ann", "", 5, JAN),
        ("r2", "a", "bob", "", 3, FEB),
        ("r3", "a", "ann", "", 1, NEXT_JAN),
        ("r4", "b", "bob", "", 4, JAN),
        ("r5", "b", None, "", 9, JAN),
        ("r6", "c", "ghost", "", 2, None),
        ("r7", "shut", "ann", "", None, None),
        ("r8", "far", "ann", "", None, None),
        ("r9", "gone", "ann", "", None, None),
    ],
    "reviewers": [
        ("ann", None, None, date(2016, 6, 1)),
        ("bob", None, None, date(2017, 1, 11)),
        ("idle", None, None, date(2016, 1, 1)),
    ],
    "county_income": [
        (None, None, area, None, None, None, None, income, None)
        for area, income in [
            ("Dane County, Wisconsin", "61000"),
            ("Green County, Wisconsin", "30000"),
            ("Green Lake County, Wisconsin", "41000.9"),
            ("Essex County, Vermont", "(X)"),
        ]
    ],
    "zip_codes": [
        (zip_code, None, None, None, state, county)
        for zip_code, state, county in [
            ("1", "WI", "Dane"),
            ("2", "WI", "Green"),
            ("3", "WI", "Green Lake"),
            ("4", "VT", "Essex"),
        ]
    ],
    "feed_lines": [
        make_feed_row(1, "2018-07-02", "business", {"business_id": "a", "is_open": 0}),
        make_feed_row(2, "2018-07-01", "business", {"business_id": "a", "is_open": 1}),
        make_feed_row(
            3,
            "2018-07-01",
            "business",
            {"business_id": "b", "is_open": 1, "state": "WI"},
        ),
        make_feed_row(4, "2018-07-01", "business", {"business_id": "shut"}),
    ],
    "label_lines": list(
        enumerate(["1 7 5 -1 2014-1-1", "2 7 3 1 2014-1-1", "2 8 1 1 2014-1-1"])
    ),
    "content_lines": list(
        enumerate(["1 7 2014-1-1 x", "2 7 2014-1-1 y", "2 7 2014-1-2 z"])
    ),
}

EXPECTED = {
    "review_drop_reasons": [
        ("r6", "c", "no_income_row"),
        ("r7", "shut", "not_open"),
        ("r8", "far", "other_state"),
        ("r9", "gone", "unknown_business"),
    ],
    "county_match_audit": [
        ("wi", "dane", 1, 1, 1, 61000, 61000),
        ("wi", "green", 1, 2, 1, 41000, 30000),
        ("wi", "green lake", 1, 0, 1, None, 41000),
    ],
    "stale_restaurants": [("a", "not_open", 1, 3), ("b", "not_restaurant", 3, 2)],
    "business_totals_check": [
        ("a", True, 20, 4.5, 3, 3.0, -17),
        ("b", True, 20, 3.0, 2, 4.0, -18),
        ("c", True, 20, 3.0, 1, 2.0, -19),
        ("shut", True, 20, 3.0, 1, None, -19),
        ("far", True, 20, 3.0, 1, None, -19),
        ("shop", True, 20, 3.0, 0, None, -20),
        ("gone", False, None, None, 1, None, None),
    ],
    "reviewer_link_check": [
        ("r4", "bob", JAN, "before_signup", 10),
        ("r5", None, JAN, "no_user", None),
        ("r6", "ghost", None, "unknown_user", None),
    ],
    "label_match_audit": [(2, DAY, 1, 2, "several"), (2, DAY_AFTER, 1, 0, "no_label")],
    "successful_rating_patterns": [
        ("a", 2017, 2, 0, 0, 1, 0, 1, 4.0),
        ("a", 2018, 1, 1, 0, 0, 0, 0, 1.0),
    ],
    "ratings_by_income_and_price": [
        (60000, 1, 1, 3, 3.0, 1 / 3),
        (40000, 2, 1, 1, 4.0, 1.0),
    ],
    "income_rating_correlation": [("WI", 2, -1.0, -0.5)],
    "area_rating_rollup": [
        ("all", None, None, None, 5, 2, 2, 3.25),
        ("state", "wi", None, None, 5, 2, 2, 3.25),
        ("county", "wi", "dane", None, 3, 1, 2, 3.0),
        ("county", "wi", "green", None, 2, 1, 1, 4.0),
        ("zip", "wi", "dane", "1", 3, 1, 2, 3.0),
        ("zip", "wi", "green", "2", 2, 1, 1, 4.0),
    ],
    "category_ratings": [("WI", "Restaurants", 3, 5, 3.0), ("WI", "Thai", 1, 3, 3.0)],
    "monthly_rating_trend": [
        ("a", JAN, 1, 5.0, 5.0, 5.0),
        ("a", FEB, 1, 3.0, 4.0, 4.0),
        ("a", NEXT_JAN, 1, 1.0, 2.0, 3.0),
        ("b", JAN, 1, 4.0, 4.0, 4.0),
    ],
    "reviewer_cohorts": [
        (2016, 1, 2, 1, 1, 5.0),
        (2016, 2, 2, 1, 1, 1.0),
        (2017, 0, 1, 1, 1, 3.0),
    ],
    "nearby_competitors": [
        ("a", 1, "b", STEP_KM, 1, 2, 3.0, 4.0),
        ("b", 1, "a", STEP_KM, 2, 1, 4.0, 3.0),
    ],
    "add_market_to_store": [
        ("income", "WI", 0, 0, 2, 2),
        ("business", "WI", 0, 0, 3, 3),
        ("review", "WI", 0, 0, 5, 5),
        *((table, "VT", 1, 0, 0, 1) for table in ("income", "business", "review")),
    ],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("by-hand"), TABLES))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data, name):
    assert_same_rows(PLANS[name](spark, data.data_dir).collect(), EXPECTED[name])


def test_ranks_restaurants_per_city_by_mean_rating(data):
    ranked = ratings.best_restaurants_by_city(
        data["reviews"], data.restaurants, k=2, min_reviews=1
    )
    expected = [
        ("WI", "town", 1, "b", "B", 1, 4.0),
        ("WI", "town", 2, "a", "A", 3, 3.0),
    ]
    assert_same_rows(ranked.collect(), expected)


def test_burst_threshold_is_five_times_trailing_30_day_mean(spark):
    # January 1 is the first day of the 30-day lookback window for January 31.
    daily_counts = [("a", 1, 24), ("a", 31, 4), ("b", 1, 25), ("b", 31, 4), ("c", 1, 3)]
    rows = [
        (f"{business}-{day}-{n}", business, [1, 3, 4, 5][n % 4], date(2017, 1, day))
        for business, day, count in daily_counts
        for n in range(count)
    ]
    reviews = make_df(
        spark, "review_id string, business_id string, stars int, date date", rows
    )
    bursts = [("a", JAN, 24, 0, 12, 6), ("a", date(2017, 1, 31), 4, 24, 2, 1)]
    assert_same_rows(
        behaviour.detect_burst_days(reviews).collect(),
        [*bursts, ("b", JAN, 25, 0, 12, 7)],
    )


def test_author_bias_after_two_iterations(data):
    # The global mean is 3. The first iteration gives business effects 0, 1/6 and -1/6,
    # and author biases 0, 5/42 and -5/36.
    adjusted = behaviour.adjust_for_author_bias(data["reviews"], iterations=2)
    effects = [
        ("a", 3, 3.0, -5 / 336),
        ("b", 1, 4.0, 37 / 252),
        ("c", 1, 2.0, -31 / 216),
    ]
    assert_same_rows(
        adjusted.collect(), [(*fields, 3 + effect) for *fields, effect in effects]
    )


def test_deception_risk_after_two_iterations(data):
    # The first iteration gives product risks 1/2 and 0, and user risks 3/4 and 1/8.
    risks = known_deception.propagate_deception_risk(
        data.labelled_reviews, iterations=2
    )
    products = [("product", 7, 2, 7 / 16), ("product", 8, 1, 1 / 8)]
    assert_same_rows(
        risks.collect(), [*products, ("user", 1, 1, 23 / 32), ("user", 2, 2, 9 / 64)]
    )


def test_dashboards_accept_custom_period_and_star_thresholds(spark):
    schema = "business_id string, r_stars int, r_date date, prediction double"
    april = date(2017, 4, 1)
    scored = make_df(
        spark, schema, [("a", 5, JAN, 0.0), ("a", 3, FEB, 1.0), ("a", 4, april, 0.0)]
    )
    quarters = [("a", JAN, 2, 4.0, 1, 3.0), ("a", april, 1, 4.0, 0, None)]
    assert_same_rows(verdicts.genuine_ratings(scored, "quarter").collect(), quarters)
    assert_same_rows(
        verdicts.deceptive_vs_genuine(scored, 5, 3).collect(), [("a", 3, 1, 1, 1, 1)]
    )
