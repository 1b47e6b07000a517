"""Scaling tests for term ratings on synthetic reviews."""

from starsift.operators.terms import Lexicon
from starsift.reports.words import term_ratings
from starsift.session import using_settings
from tests.event_log import logged
from tests.support import make_df

SMALL_TASKS_CONF = {
    "spark.starsift.textBytesPerTask": "50000",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def test_task_size_stays_bounded_as_review_count_grows(spark, tmp_path):
    lexicon = Lexicon(None, make_df(spark, "word string", []))
    max_task_rows = []
    unique_words_expr = (
        "array_join(transform(sequence(1, 20), n -> hex(hash(id, n))), ' ')"
    )
    for n_reviews in (1000, 5000):
        spark.range(n_reviews, numPartitions=1).selectExpr(
            "string(id) AS review_id",
            "'diner' AS business_id",
            "int(id % 5 + 1) AS stars",
            f"concat('soup soup ', {unique_words_expr}) AS text",
        ).write.parquet(path := str(tmp_path / str(n_reviews)))
        with using_settings(spark, SMALL_TASKS_CONF), logged(spark) as event_log:
            ratings_df = term_ratings(spark.read.parquet(path), lexicon)
            assert ratings_df.collect() == [("diner", "soup", n_reviews, 3.0, 3.0)]
            assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        max_task_rows.append(event_log.most_rows_written_by_a_task())
    assert max_task_rows[1] < 2 * max_task_rows[0]
