"""Specs for the four core tables, populated by the load job and read by downstream jobs."""

from starsift.sources.store import TableSpec

BUSINESS = TableSpec(
    "business",
    "b_id string, name string, city string, state string, review_count bigint, categories string, "
    "postal_code string, latitude double, longitude double, pricerange int, b_stars double",
    key=("b_id",),
)

INCOME = TableSpec(
    "income",
    "zip_code string, state string, county string, avg_income int",
    key=("zip_code",),
)

REVIEW = TableSpec(
    "review",
    "review_id string, business_id string, zip_code string, user_id string, review string, "
    "r_stars int, r_date date",
    key=("review_id",),
    sort_by=("business_id",),
)

USER = TableSpec(
    "user",
    "user_id string, average_stars double, review_count bigint, member_since date",
    key=("user_id",),
)

CORE_TABLES = (BUSINESS, INCOME, REVIEW, USER)
