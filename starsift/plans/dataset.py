"""Access to a directory of Parquet input tables and the tables derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.training import train_model
from starsift.operators.classifier import load_model, save_model
from starsift.operators.examples import distinct_labels, labelled_examples
from starsift.operators.income import zip_income
from starsift.operators.restaurants import (
    select_open_restaurants,
    select_restaurant_reviews,
    restaurant_zip_codes,
)
from starsift.operators.reviews import deduplicate_reviews
from starsift.operators.terms import Lexicon
from starsift.scratch import materialize, scratch_path
from starsift.sources.corpus import read_labels, read_texts
from starsift.sources.dumps import INCOME_CSV
from starsift.sources.lemmas import lemma_dictionary
from starsift.sources.records import PRICE_FIELD
from starsift.sources.store import Store

_LINES = "line_id bigint, line string"

# Each table is a file or directory named ``<name>.parquet``, with lowercase column names.
SCHEMAS = {
    "reviews": (
        "review_id string, business_id string, user_id string, text string, stars int, date date"
    ),
    "businesses": (
        "business_id string, name string, city string, state string, postal_code string, "
        "latitude double, longitude double, stars double, review_count bigint, is_open int, "
        f"categories string, attributes struct<{PRICE_FIELD.lower()}: string>"
    ),
    "reviewers": "user_id string, average_stars double, review_count bigint, member_since date",
    "feed_lines": "line_id bigint, arrived_at timestamp_ntz, kind string, line string",
    "label_lines": _LINES,
    "content_lines": _LINES,
    "county_income": INCOME_CSV,
    "zip_codes": (
        "zip_code string, latitude string, longitude string, city string, state string, "
        "county string"
    ),
    "lemma_lines": _LINES,
    "stop_words": "word string",
}


class Dataset:
    """The input tables under ``data_dir``. Each table is read lazily, on access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, model_path: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._model_path = model_path

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream of the existing and newly arriving files in its directory."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can also be a single file.
        return reader.schema(SCHEMAS[name]).parquet(f"{self.data_dir}/{name}[.]parquet")

    @cached_property
    def businesses(self) -> DataFrame:
        """All businesses, with the nested price range flattened to ``price_raw``."""
        price = F.col("attributes")[PRICE_FIELD.lower()]
        return self["businesses"].withColumn("price_raw", price).drop("attributes")

    @cached_property
    def restaurants(self) -> DataFrame:
        """The rows that the load job writes to the business table."""
        return select_open_restaurants(self.businesses)

    @cached_property
    def income(self) -> DataFrame:
        """The rows that the load job writes to the income table."""
        return materialize(
            zip_income(self["county_income"], self["zip_codes"]), "income"
        )

    @cached_property
    def restaurant_zip_codes(self) -> DataFrame:
        """The restaurants whose reviews are eligible for loading, with their ZIP codes."""
        return restaurant_zip_codes(self.restaurants, self.income)

    @cached_property
    def kept_reviews(self) -> DataFrame:
        """The reviews eligible for loading, in the review table's schema, before deduplication."""
        return select_restaurant_reviews(self["reviews"], self.restaurant_zip_codes)

    @cached_property
    def stored_reviews(self) -> DataFrame:
        """The rows that the load job writes to the review table."""
        return deduplicate_reviews(self.kept_reviews)

    @cached_property
    def texts(self) -> DataFrame:
        """The well-formed lines of the corpus's text file."""
        return read_texts(self["content_lines"])

    @cached_property
    def labels(self) -> DataFrame:
        """The well-formed lines of the corpus's label file."""
        return read_labels(self["label_lines"])

    @cached_property
    def labelled_reviews(self) -> DataFrame:
        """The deduplicated labels."""
        return distinct_labels(self.labels)

    @cached_property
    def examples(self) -> DataFrame:
        """One labelled text per user in the corpus."""
        return labelled_examples(self.texts, self.labels)

    @cached_property
    def stored_examples(self) -> DataFrame:
        """The examples, materialized once because training makes many passes over them."""
        return materialize(
            self.examples.select("user_id", "review", "label"), "examples"
        )

    @cached_property
    def model(self) -> PipelineModel:
        """The model at ``model_path`` if given, otherwise the default trained on the corpus."""
        if self._model_path:
            return load_model(self._model_path)
        return train_model(self.stored_examples)

    @cached_property
    def saved_model(self) -> str:
        """The path to :attr:`model`, which is saved to scratch if no ``model_path`` was given."""
        if self._model_path:
            return self._model_path
        save_model(self.spark, self.model, path := scratch_path(self.spark, "model"))
        return path

    def lexicon(self, lowercase: bool = True, keep_breaks: bool = False) -> Lexicon:
        """Build a lexicon from the dataset's lemma dictionary and stop words."""
        dictionary = lemma_dictionary(self["lemma_lines"])
        return Lexicon(dictionary, self["stop_words"], lowercase, keep_breaks)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, scratch_path(spark, "store"))
