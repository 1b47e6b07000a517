"""Data quality audits for records that the load job drops, mismatches or does not validate.

``reviews`` and ``businesses`` are full dumps, and ``reviews`` may contain duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import valid_stars_or_null
from starsift.operators.income import COUNTY_KEY, county_incomes, covered_zip_codes
from starsift.operators.joins import lookup_join
from starsift.operators.restaurants import disqualification_reason
from starsift.operators.reviews import deduplicate_reviews
from starsift.operators.rows import last_per_key
from starsift.sources.feed import ARRIVAL_ORDER


def find_dropped_reviews(
    reviews: DataFrame, businesses: DataFrame, income: DataFrame
) -> DataFrame:
    """Return the reviews dropped by the load job, each with the first applicable ``reason``."""
    income_zips = income.select(
        F.col("zip_code").alias("postal_code"), F.lit(True).alias("matched")
    )
    income_status = F.when(F.col("matched"), "stored").otherwise("no_income_row")
    load_statuses = lookup_join(businesses, income_zips, "postal_code", "left").select(
        "business_id",
        F.coalesce(disqualification_reason(), income_status).alias("reason"),
    )
    return deduplicate_reviews(
        lookup_join(
            reviews.select("review_id", "business_id"),
            load_statuses,
            "business_id",
            "left",
        )
        .fillna({"reason": "unknown_business"})
        .filter(F.col("reason") != "stored")
        .select("review_id", "business_id", "reason")
    )


def audit_county_matches(areas: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Compare each county's income matches when joining on its first word versus its full name."""
    audit = (
        covered_zip_codes(zip_codes)
        .dropna(subset="county")
        .groupBy(COUNTY_KEY)
        .agg(F.count_distinct("zip_code").alias("n_zips"))
    )
    for method in ("short", "full"):
        matches = county_incomes(areas, full_names=method == "full").withColumnsRenamed(
            {"n_areas": f"n_{method}", "avg_income": f"income_{method}"}
        )
        audit = audit.join(matches, COUNTY_KEY, "left")
    return audit.fillna(0, ["n_short", "n_full"]).select(
        *COUNTY_KEY, "n_zips", "n_short", "n_full", "income_short", "income_full"
    )


def find_stale_restaurants(
    restaurants: DataFrame, business_records: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return stored restaurants disqualified by their latest feed record, with review counts."""
    eligibility = business_records.select(
        "business_id", *ARRIVAL_ORDER, disqualification_reason().alias("reason")
    )
    review_counts = deduplicate_reviews(reviews).groupBy("business_id").count()
    return (
        last_per_key(eligibility, ["business_id"], ARRIVAL_ORDER)
        .dropna(subset="reason")
        .join(restaurants, F.col("business_id") == F.col("b_id"), "left_semi")
        .join(review_counts, "business_id", "left")
        .select(
            "business_id", "reason", "line_id", F.zeroifnull("count").alias("n_reviews")
        )
    )


def reconcile_business_totals(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reconcile each business's published review count and rating against the review dump."""
    published = businesses.select(
        "business_id", "review_count", "stars", F.lit(1).alias("listing")
    )
    computed = (
        deduplicate_reviews(reviews, "business_id")
        .groupBy("business_id")
        .agg(F.count("*").alias("n"), F.avg(valid_stars_or_null()).alias("avg_stars"))
    )
    return published.join(computed, "business_id", "full").select(
        "business_id",
        F.col("listing").isNotNull().alias("listed"),
        "review_count",
        "stars",
        F.zeroifnull("n").alias("n_reviews"),
        "avg_stars",
        F.try_subtract(F.zeroifnull("n"), "review_count").alias("count_gap"),
    )


def find_invalid_author_references(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Return reviews with a null or unknown author, or dated before the author's signup."""
    user_lookup = users.select("user_id", "member_since", F.lit(True).alias("known"))
    is_before_signup = F.col("date") < F.col("member_since")
    violation_type = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("known").isNull(), "unknown_user")
        .when(is_before_signup, "before_signup")
    )
    joined = lookup_join(
        reviews.select("review_id", "user_id", "date"), user_lookup, "user_id", "left"
    )
    audited_reviews = joined.select(
        "review_id",
        "user_id",
        "date",
        violation_type.alias("problem"),
        F.when(is_before_signup, F.datediff("member_since", "date")).alias(
            "days_early"
        ),
    )
    return deduplicate_reviews(audited_reviews, "problem")


def find_label_mismatches(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (user, date) keys without exactly one text and one label, with the mismatch type."""
    lines = texts.select("user_id", "date").unionByName(
        labels.select("user_id", "date", "label"), allowMissingColumns=True
    )
    n_texts = F.count_if(F.col("label").isNull())
    n_labels = F.count("label")
    status = (
        F.when(n_labels == 0, "no_label")
        .when(n_texts == 0, "no_text")
        .when(F.min("label") != F.max("label"), "conflict")
        .when(F.count("*") > 2, "several")
    )
    return (
        lines.groupBy("user_id", "date")
        .agg(
            n_texts.alias("n_texts"), n_labels.alias("n_labels"), status.alias("status")
        )
        .dropna(subset="status")
    )
