"""Plans for rating dashboards that do not depend on the classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.dataset import Dataset
from starsift.reports import ratings


def successful_rating_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly rating distribution of each successful restaurant."""
    data = Dataset(spark, data_dir)
    return ratings.successful_restaurant_ratings(data["reviews"], data.restaurants)


def ratings_by_income_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate restaurant counts and ratings by area income band and price range."""
    data = Dataset(spark, data_dir)
    return ratings.ratings_by_income_and_price(
        data["reviews"], data.restaurants, data.income
    )


def income_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between restaurant rating and area income for each state."""
    data = Dataset(spark, data_dir)
    return ratings.income_correlation(
        data.stored_reviews, data.restaurants, data.income
    )


def area_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review totals by ZIP code, county, state and overall for a drill-down map."""
    data = Dataset(spark, data_dir)
    return ratings.area_rollup(data.stored_reviews, data.income)


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by state and category tag, such as cuisine."""
    data = Dataset(spark, data_dir)
    return ratings.ratings_by_category(data["reviews"], data.restaurants)


def top_restaurants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated restaurants in each city."""
    data = Dataset(spark, data_dir)
    return ratings.best_restaurants_by_city(data["reviews"], data.restaurants)


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's price and rating with its five nearest competitors within 10 km."""
    data = Dataset(spark, data_dir)
    return ratings.nearest_competitors(data["reviews"], data.restaurants)


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's monthly, trailing 12-month and cumulative average ratings."""
    return ratings.monthly_trend(Dataset(spark, data_dir)["reviews"])


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review activity and average rating by signup year and years since signup."""
    data = Dataset(spark, data_dir)
    return ratings.signup_cohorts(data["reviews"], data["reviewers"])
