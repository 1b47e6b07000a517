"""Rating reports by restaurant, location, category, time and author.

``reviews`` has the dump's columns and may contain duplicates. ``restaurants``, ``income``,
``users`` and ``stored_reviews`` come from the four stored tables. Where possible, reviews are
pre-aggregated to one row per business to avoid join skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.functions.geography import INCOME_BAND_WIDTH, income_band
from starsift.functions.ratings import (
    is_high,
    is_rated,
    truncate_to_period,
    pooled_mean,
    star_counts,
    total,
    valid_stars_or_null,
)
from starsift.operators.joins import HotKeys, lookup_join
from starsift.operators.neighbours import nearest_neighbours
from starsift.operators.ranking import top_k_per_group
from starsift.operators.reviews import select_rated_reviews
from starsift.scratch import materialize

_AREA_KEYS = ("state", "county", "zip_code")


def successful_restaurant_ratings(
    reviews: DataFrame,
    restaurants: DataFrame,
    min_stars: float = 4,
    min_reviews: int = 20,
    period: str = "year",
) -> DataFrame:
    """Compute the star distribution by period for each successful restaurant.

    A restaurant qualifies if its listed rating and review count meet the given minimums.
    """
    successful = restaurants.filter(
        F.col("b_stars").between(min_stars, 5) & (F.col("review_count") >= min_reviews)
    )
    period_stats = (
        select_rated_reviews(reviews, "date")
        .groupBy("business_id", truncate_to_period("date", period))
        .agg(
            F.count("*").alias("n_reviews"),
            *star_counts(),
            F.avg("stars").alias("avg_stars"),
        )
    )
    return period_stats.join(
        successful, F.col("business_id") == F.col("b_id"), "left_semi"
    )


def ratings_by_category(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute restaurant count, review count and mean rating per state and category.

    A restaurant may belong to multiple categories.
    """
    tags = F.transform(F.split("categories", ","), lambda tag: F.trim(tag))
    return (
        _with_rating_totals(restaurants, reviews)
        .withColumn("category", F.explode(F.array_remove(F.array_distinct(tags), "")))
        .groupBy("state", "category")
        .agg(*_restaurant_rating_aggregates())
    )


def ratings_by_income_and_price(
    reviews: DataFrame, restaurants: DataFrame, income: DataFrame
) -> DataFrame:
    """Compute counts, mean rating and share of high ratings per income band and price range."""
    bands = income.dropna(subset="avg_income").select(
        F.col("zip_code").alias("postal_code"),
        income_band(F.col("avg_income")).alias("income_band"),
    )
    return (
        _with_rating_totals(lookup_join(restaurants, bands, "postal_code"), reviews)
        .groupBy("income_band", "pricerange")
        .agg(
            *_restaurant_rating_aggregates(),
            pooled_mean("n_high", "n_reviews").alias("high_share"),
        )
    )


def best_restaurants_by_city(
    reviews: DataFrame, restaurants: DataFrame, k: int = 10, min_reviews: int = 20
) -> DataFrame:
    """Return each city's ``k`` top-rated restaurants with at least ``min_reviews`` reviews."""
    candidates = (
        _with_rating_totals(restaurants, reviews)
        .withColumn("city", F.lower(F.trim("city")))
        .filter((F.col("city") != "") & (F.col("n_reviews") >= min_reviews))
        .withColumn("avg_stars", F.col("star_sum") / F.col("n_reviews"))
    )
    order = [F.desc("avg_stars"), F.desc("n_reviews"), "business_id"]
    return top_k_per_group(candidates, ["state", "city"], order, k).select(
        "state", "city", "rank", "business_id", "name", "n_reviews", "avg_stars"
    )


def nearest_competitors(
    reviews: DataFrame, restaurants: DataFrame, k: int = 5, max_km: float = 10.0
) -> DataFrame:
    """Compare each restaurant's price and rating with its ``k`` nearest within ``max_km``."""
    avg_stars = (F.col("star_sum") / F.col("n_reviews")).alias("avg_stars")
    stats = _with_rating_totals(restaurants, reviews).select(
        "business_id", "pricerange", avg_stars
    )
    stats = materialize(stats, "standings")
    competitors = stats.toDF(
        "competitor_id", "competitor_pricerange", "competitor_avg_stars"
    )
    pair_cols = ["business_id", "rank", "competitor_id", "distance_km"]
    pairs = (
        nearest_neighbours(restaurants, "b_id", k, max_km)
        .toDF(*pair_cols)
        .join(stats, "business_id")
    )
    return lookup_join(pairs, competitors, "competitor_id").select(
        *pair_cols,
        "pricerange",
        "competitor_pricerange",
        "avg_stars",
        "competitor_avg_stars",
    )


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute each business's monthly, trailing 12-month and cumulative mean ratings."""
    monthly_totals = (
        select_rated_reviews(reviews, "business_id", "date")
        .groupBy("business_id", F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("n_reviews"), F.sum("stars").alias("star_sum"))
    )
    # Window partitions stay small: after aggregation, each business has one row per month.
    window = Window.partitionBy("business_id").orderBy(
        F.year("month") * 12 + F.month("month")
    )

    def mean_over(frame: WindowSpec) -> Column:
        return F.sum("star_sum").over(frame) / F.sum("n_reviews").over(frame)

    return monthly_totals.withColumns(
        {
            "avg_stars": F.col("star_sum") / F.col("n_reviews"),
            "trailing_avg_stars": mean_over(window.rangeBetween(-11, 0)),
            "running_avg_stars": mean_over(
                window.rangeBetween(Window.unboundedPreceding, 0)
            ),
        }
    ).drop("star_sum")


def signup_cohorts(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Compute activity and mean rating per sign-up year cohort, by years since sign-up."""
    members = users.dropna(subset="member_since").select("user_id", "member_since")
    cohort = F.year("member_since").alias("cohort_year")
    cohort_sizes = members.groupBy(cohort).agg(F.count("*").alias("cohort_size"))
    activity = (
        lookup_join(
            select_rated_reviews(reviews, "user_id", "date"), members, "user_id"
        )
        .filter(F.col("date") >= F.col("member_since"))
        .groupBy(cohort, (F.year("date") - F.year("member_since")).alias("years_since"))
        .agg(
            F.count_distinct("user_id").alias("n_active"),
            F.count("*").alias("n_reviews"),
            F.avg("stars").alias("avg_stars"),
        )
    )
    return activity.join(cohort_sizes, "cohort_year").select(
        "cohort_year",
        "years_since",
        "cohort_size",
        "n_active",
        "n_reviews",
        "avg_stars",
    )


def income_correlation(
    stored_reviews: DataFrame, restaurants: DataFrame, income: DataFrame
) -> DataFrame:
    """Correlate restaurants' mean ratings with area income in each state.

    The regression ``slope`` is in stars per $10,000.
    """
    mean_ratings = (
        stored_reviews.filter(is_rated("r_stars"))
        .groupBy(F.col("business_id").alias("b_id"), "zip_code")
        .agg(F.avg("r_stars").alias("y"))
        .join(restaurants.select("b_id", "state"), "b_id")
    )
    scaled_income = income.dropna(subset="avg_income").select(
        "zip_code", (F.col("avg_income") / INCOME_BAND_WIDTH).alias("x")
    )
    points = lookup_join(mean_ratings, scaled_income, "zip_code")
    # Compare min and max, since the floating-point variance of a constant column may not be 0.
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    covariance = F.covar_pop("x", "y")
    return points.groupBy("state").agg(
        F.count("*").alias("n_restaurants"),
        F.when(
            has_variance, covariance / (F.stddev_pop("x") * F.stddev_pop("y"))
        ).alias("correlation"),
        F.when(has_variance, covariance / F.var_pop("x")).alias("slope"),
    )


def area_rollup(stored_reviews: DataFrame, income: DataFrame) -> DataFrame:
    """Roll up review, restaurant and distinct author counts and mean rating by area.

    Businesses and authors are each pre-aggregated to one row per ZIP code before the rollup
    expands them to four levels: ZIP code, county, state and grand total.
    """
    business_totals = stored_reviews.groupBy("zip_code", "business_id").agg(
        F.count("*").alias("n"),
        F.count(valid_stars_or_null("r_stars")).alias("n_rated"),
        F.sum(valid_stars_or_null("r_stars")).alias("star_sum"),
    )
    authors = stored_reviews.select("zip_code", "user_id").distinct()
    partial_aggregates = business_totals.unionByName(authors, allowMissingColumns=True)
    level = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("county") == 1, "state")
        .when(F.grouping("zip_code") == 1, "county")
        .otherwise("zip")
    )
    return (
        lookup_join(partial_aggregates, income.select(*_AREA_KEYS), "zip_code")
        .rollup(*_AREA_KEYS)
        .agg(
            level.alias("level"),
            F.sum("n").alias("n_reviews"),
            F.count("business_id").alias("n_restaurants"),
            F.count_distinct("user_id").alias("n_reviewers"),
            pooled_mean("star_sum", "n_rated").alias("avg_stars"),
        )
        .select(
            "level",
            *_AREA_KEYS,
            "n_reviews",
            "n_restaurants",
            "n_reviewers",
            "avg_stars",
        )
    )


def review_facts(
    stored_reviews: DataFrame,
    restaurants: DataFrame,
    income: DataFrame,
    users: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Build the denormalised review fact table for dashboards.

    Each row is a review, without its text, joined to its restaurant, area and author attributes.
    Pass ``hot_keys`` to reuse the ``user_id`` and ``business_id`` counts from an earlier join.
    """
    review_cols = [
        "review_id",
        "business_id",
        "zip_code",
        "user_id",
        "r_stars",
        "r_date",
    ]
    restaurant_cols = ["name", "city", "state", "pricerange", "b_stars"]
    area_cols = ["county", "avg_income"]
    author_cols = ["member_since", "user_review_count"]
    author_dim = users.withColumnRenamed("review_count", "user_review_count")
    restaurant_dim = restaurants.withColumnsRenamed(
        {"b_id": "business_id", "postal_code": "zip_code"}
    )
    restaurant_dim = lookup_join(
        restaurant_dim, income.select("zip_code", *area_cols), "zip_code", "left"
    )
    facts = stored_reviews.select(*review_cols)
    hot_keys = hot_keys or HotKeys(facts, "user_id", "business_id")
    facts = lookup_join(
        facts, author_dim.select("user_id", *author_cols), "user_id", "left", hot_keys
    )
    restaurant_dim = restaurant_dim.select("business_id", *restaurant_cols, *area_cols)
    facts = lookup_join(facts, restaurant_dim, "business_id", hot=hot_keys)
    return facts.select(
        *review_cols,
        F.year("r_date").alias("year"),
        *restaurant_cols,
        *area_cols,
        *author_cols,
    )


def _with_rating_totals(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the count and sum of valid ratings to each restaurant, or nulls if it has none."""
    totals = (
        select_rated_reviews(reviews)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.sum("stars").alias("star_sum"),
            F.count_if(is_high()).alias("n_high"),
        )
    )
    return restaurants.withColumnRenamed("b_id", "business_id").join(
        totals, "business_id", "left"
    )


def _restaurant_rating_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_restaurants"),
        total("n_reviews").alias("n_reviews"),
        pooled_mean("star_sum", "n_reviews").alias("avg_stars"),
    ]
