"""Plans that parse raw input lines into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.updates import route_feed_lines
from starsift.plans.dataset import Dataset
from starsift.reports.fields import audit_fields
from starsift.scratch import scratch_path
from starsift.sources.corpus import parse_content_lines, parse_label_lines
from starsift.sources.feed import read_records
from starsift.sources.lemmas import lemma_dictionary


def read_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's review records, dropping malformed lines and nulling invalid fields."""
    return read_records(Dataset(spark, data_dir)["feed_lines"], "review").drop(
        "arrived_at"
    )


def read_business_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's business records, including the nested price range."""
    return read_records(Dataset(spark, data_dir)["feed_lines"], "business").drop(
        "arrived_at"
    )


def read_user_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's user records."""
    return read_records(Dataset(spark, data_dir)["feed_lines"], "user").drop(
        "arrived_at"
    )


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route feed lines by kind and return the quarantined lines with their rejection reasons."""
    rejected = route_feed_lines(
        Dataset(spark, data_dir)["feed_lines"], scratch_path(spark, "lines")
    )
    return rejected.select("line_id", "kind", "reason", "line")


def audit_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, parsed and silently dropped values for each JSON field in the feed."""
    return audit_fields(Dataset(spark, data_dir)["feed_lines"])


def read_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the label file and flag whether it is well-formed."""
    return parse_label_lines(Dataset(spark, data_dir)["label_lines"])


def read_content_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the training text file and flag whether it is well-formed."""
    return parse_content_lines(Dataset(spark, data_dir)["content_lines"])


def read_lemma_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lemma dictionary as a lookup table with one lemma per word form."""
    return lemma_dictionary(Dataset(spark, data_dir)["lemma_lines"])
