"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last preserve the schema of ``docs``, recomputing ``n_chars`` whenever the text changes.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from starsift.llm.plans import load_tokenizer, pack_texts, read_table
from starsift.llm.quality import drop_low_quality
from starsift.llm.repeats import remove_repeats
from starsift.llm.sanitisation import sanitise
from starsift.llm.tables import write_table
from starsift.scratch import scratch_path, short_lived_scratch
from starsift.session import build_session

# A passage of over 50 words reaches this size unless its words average fewer than three letters.
MIN_REPEAT_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty documents and those failing the quality rules calibrated on ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages and drop any documents left blank."""
    deduplicated = remove_repeats(docs, MIN_REPEAT_BYTES)
    return _update_char_count(deduplicated.filter(F.col("text").rlike(r"\S")))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers and the terms that disclose them. No documents are dropped."""
    return _update_char_count(sanitise(docs, output="text", spans=None))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's sequence and token offset. Null text yields only a separator."""
    return pack_texts(docs, load_tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", remove_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result and reading it back for the next.

    Each stage writes a new table, named after the stage, under ``output_dir``. If that is omitted,
    the results last only until the application ends. An empty corpus produces empty tables.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)
        with short_lived_scratch():
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus, args.output)


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    main()
