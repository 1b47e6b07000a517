"""Tests for readers and exports. All malformed lines in this file are synthetic."""

import csv
import json
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starsift.jobs.extracts import export_reviews
from starsift.reports.fields import audit_fields
from starsift.session import using_settings
from starsift.sources import dumps
from starsift.sources.corpus import parse_content_lines, parse_label_lines
from starsift.sources.exports import publish, read_csv, write_csv
from starsift.sources.feed import validate_lines, read_records
from starsift.sources.lemmas import english_stop_words, lemma_dictionary
from tests.event_log import logged
from tests.support import (
    make_feed_df,
    make_df,
    make_lines_df,
    get_executed_plan,
    collect_sorted_rows,
)


def make_review_feed(spark, lines):
    return make_feed_df(
        spark, [(n, "2018-07-01", "review", line) for n, line in enumerate(lines)]
    )


def test_validate_lines_assigns_rejection_reasons(spark):
    reasons = {
        ' {"review_id": "r"} ': None,
        '{"review_id": "r", "votes": 1, "votes": 2}': None,
        "\t\x0b": "blank",
        '{"review_id": "r"},{"_seal": 0}': "not_object",
        '{"review_id": "r"}]}': "not_object",
        '{"review_id": "r", "stars": NaN}': "not_object",
        '{"review_id": "r",}': "not_object",
        '{"review_id": "r", "extra": "raw\ttab"}': "not_object",
        '""': "not_object",
        '{"REVIEW_ID": "r"}': "no_id",
        '{"review_id": true}': "no_id",
        '{"nested": {"review_id": "r"}}': "no_id",
    }
    validated = validate_lines(make_review_feed(spark, reasons))
    assert dict(validated.select("line", "reason").collect()) == reasons


def test_parsing_corrupt_lines_matches_strict_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_review_id(line):
        try:
            value = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            return None
        review_id = value.get("review_id") if isinstance(value, dict) else None
        return review_id if isinstance(review_id, str) and review_id else None

    rng = random.Random(1)
    valid_line = '{"review_id": "r\\u00e9", "stars": -4.0e0, "x": [1, {"y": null}], "text": "a\\"b"}'
    lines = []
    for _ in range(3000):
        offset = rng.randrange(len(valid_line) + 1)
        noise = "".join(rng.choices('{}[]",:\\ 0e.-', k=rng.randint(0, 2)))
        lines.append(
            valid_line[:offset] + noise + valid_line[offset + rng.randint(0, 2) :]
        )
    expected = [
        (n, review_id)
        for n, line in enumerate(lines)
        if (review_id := parse_review_id(line))
    ]
    feed = make_review_feed(spark, lines)
    assert (
        collect_sorted_rows(read_records(feed, "review").select("line_id", "review_id"))
        == expected
    )
    assert (
        collect_sorted_rows(
            validate_lines(feed).select("line_id", "record_id").dropna()
        )
        == expected
    )


def test_every_line_is_parsed_or_rejected_regardless_of_nesting(spark):
    rng = random.Random(2)
    field_names = ["stars", "date", "attributes", "review_count", "a", "a"]

    def random_fields(depth):
        return [
            f'"{rng.choice(field_names)}": {random_value(depth)}'
            for _ in range(rng.randrange(4))
        ]

    def random_value(depth):
        if depth and rng.random() < 0.6:
            return rng.choice(["{%s}", "[{%s}]"]) % ", ".join(random_fields(depth - 1))
        return rng.choice(["1", "2.50", '"x"', "null", "1e999", "9" * 50])

    rows = []
    for line_id, kind in enumerate(["review", "business", "user"] * 300):
        id_field = f'"{kind}_id": {"7" if line_id % 5 == 0 else json.dumps("x")}'
        rows.append(
            (
                line_id,
                "2018-07-01",
                kind,
                "{%s}" % ", ".join([*random_fields(3), id_field]),
            )
        )
    # Use a new session so that no settings carry over from earlier readers.
    feed = make_feed_df(spark.newSession(), rows)
    kinds = ["review", "business", "user"]
    parsed_line_ids = [
        row.line_id for kind in kinds for row in read_records(feed, kind).collect()
    ]
    assert sorted(parsed_line_ids) == [line_id for line_id in range(900) if line_id % 5]
    rejected = validate_lines(feed).select("line_id", "reason").dropna()
    assert collect_sorted_rows(rejected) == [
        (line_id, "no_id") for line_id in range(0, 900, 5)
    ]


def test_dump_and_feed_readers_return_same_records(spark, tmp_path):
    lines = [
        '{"business_id": "a", "is_open": 1.0, "review_count": 20.0, "name": 5}',
        '{"business_id": "b", "attributes": {"x": 1, "x": 2, "RestaurantsPriceRange2": "2"}}',
        '{"business_id": ""}',
        '{"business_id": 7}',
    ]
    (tmp_path / "business.json").write_text("\n".join(lines))
    dump = dumps.read_business_dump(spark.newSession(), str(tmp_path))
    feed = make_feed_df(spark, [(0, "2018-07-01", "business", line) for line in lines])
    assert collect_sorted_rows(dump) == collect_sorted_rows(
        read_records(feed, "business").select(*dump.columns)
    )
    fields = dump.select("business_id", "is_open", "review_count", "name", "price_raw")
    assert collect_sorted_rows(fields) == [
        ("a", 1, 20, None, None),
        ("b", None, None, None, "2"),
    ]


def test_field_audit_reports_schema_mismatches(spark, caplog):
    lines = [
        ("user", '{"user_id": "u", "joined": "2015-03-01", "review_count": "3"}'),
        (
            "user",
            '{"user_id": "u", "joined": null, "review_count": "3", "review_count": 3.0}',
        ),
        ("user", '{"joined": "2015-03-01"}'),
        (
            "business",
            '{"business_id": "b", "attributes": {"a": 1, "a": 2}, " N\\u0061me": "x"}',
        ),
        ("business", '{"business_id": "b", "attributes": "None"}'),
    ]
    feed = make_feed_df(spark, [(0, "2018-07-01", *line) for line in lines])
    audit = {row[:2]: row[2:] for row in audit_fields(feed).collect()}
    assert (
        len(audit) == 24 and "no user record has a usable member_since" in caplog.text
    )
    assert audit["user", "member_since"] == (True, 2, 2, 0, 0, 0)
    assert audit["user", "joined"] == (False, 2, 0, 1, 0, 1)
    assert (
        audit["user", "review_count"]
        == audit["business", "attributes"]
        == (True, 2, 0, 0, 1, 1)
    )
    assert audit["business", " Name"] == (False, 2, 1, 0, 0, 1)
    assert audit["review", "text"] == (True, 0, 0, 0, 0, 0)
    renamed = audit_fields(feed, signup_field="joined").filter(
        "field IN ('joined', 'member_since')"
    )
    assert collect_sorted_rows(renamed) == [("user", "joined", True, 2, 0, 1, 1, 0)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    stars = {
        "5": 5,
        "5.0": 5,
        "5e0": 5,
        "-7": -7,
        "3.5": None,
        '"5"': None,
        "true": None,
    }
    stars |= {"2147483648": None, "1e999": None, "1e-30": None, "[5]": None}
    stars |= {"4.00000000000000001": None, "4.00000000000000000": 4, "50.0": 50}
    lines = [
        f'{{"review_id": "r", "stars": {raw}, "user_id": 1, "text": " a "}}'
        for raw in stars
    ]
    records = read_records(make_review_feed(spark, lines), "review")
    assert collect_sorted_rows(
        records.select("line_id", "stars", "user_id", "text")
    ) == [(n, value, None, " a ") for n, value in enumerate(stars.values())]


def test_json_is_parsed_once_with_multiple_filters(spark, odd_dir):
    records = read_records(
        spark.read.parquet(f"{odd_dir}/feed_lines.parquet"), "review"
    )
    assert (
        get_executed_plan(records.filter("stars > 1 AND text IS NOT NULL")).count(
            "from_json("
        )
        == 1
    )


def test_corpus_parsers_keep_valid_fields_of_malformed_lines(spark):
    label_lines = make_lines_df(spark, [" 7\t12 5.0 -1 2014-10-1 more", "7 x 5 0", ""])
    assert collect_sorted_rows(parse_label_lines(label_lines)) == [
        (1, 7, 12, 5.0, -1, date(2014, 10, 1), True),
        (2, 7, None, 5.0, None, None, False),
        (3, None, None, None, None, None, False),
    ]
    content_lines = make_lines_df(
        spark, ["7 12 2014-10-11 Great \t food\xa0here ", "7 12", " "]
    )
    assert collect_sorted_rows(parse_content_lines(content_lines)) == [
        (1, 7, "12", date(2014, 10, 11), "Great food\xa0here", True),
        (2, 7, "12", None, "", False),
        (3, None, None, None, "", False),
    ]


def test_ambiguous_form_maps_to_alphabetically_first_lemma(spark):
    lines = [
        "well better",
        "good better\t best \t",
        "good better",
        " x y",
        "alone",
        "fine good",
    ]
    assert collect_sorted_rows(lemma_dictionary(make_lines_df(spark, lines))) == [
        ("best", "good", 1),
        ("better", "good", 2),
        ("good", "fine", 1),
    ]


def test_default_stop_words_are_english(spark):
    assert {("the",), ("and",)} <= set(collect_sorted_rows(english_stop_words(spark)))


def test_review_dump_skips_malformed_lines_and_parses_integer_stars(spark, tmp_path):
    (tmp_path / "review.json").write_text(
        '{"review_id": "a", "stars": 5.0, "date": "2018-07-01 07:22:00", "votes": 1}\n'
        '{"review_id": "b", "stars": 3.5, "date": "soon", "text": "kept"}\n'
        '{"review_id": "c", "text": "cut o\n'
        '{"stars": 1}\n'
    )
    reviews = dumps.read_review_dump(spark, str(tmp_path / "review.json"))
    assert collect_sorted_rows(
        reviews.select("review_id", "stars", "date", "text")
    ) == [
        ("a", 5, date(2018, 7, 1), None),
        ("b", None, None, "kept"),
    ]


def test_user_dump_supports_custom_signup_field(spark, tmp_path):
    (tmp_path / "user.json").write_text('{"user_id": "u", "joined": "2015-03-01"}')
    users = dumps.read_user_dump(
        spark, str(tmp_path / "user.json"), signup_field="joined"
    )
    assert collect_sorted_rows(users.select("user_id", "member_since")) == [
        ("u", date(2015, 3, 1))
    ]


def test_line_ids_preserve_file_order_across_partitions(spark, tmp_path):
    lines = [f"line {n}" for n in range(300)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        rows = dumps.read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.line for row in rows] == lines


def test_csv_round_trip_preserves_text(spark, tmp_path):
    rng = random.Random(2)
    alphabet = ",\"\\\t\r\n aN#'é😀\x00\x1a\x85\u2028\ufeff"
    texts = [None, "", "NULL", "\\N", "x" * 100_000, *alphabet]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5000)]
    df = make_df(
        spark, "a string, n int, z string", [(t, n, t) for n, t in enumerate(texts)]
    )
    write_csv(df, path := str(tmp_path / "texts"))
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == collect_sorted_rows(
        df
    )


@pytest.mark.parametrize("n_hot_copies", [0, 5000])
def test_export_overwrites_previous_output_with_sorted_standard_csv(
    spark, tmp_path, as_if_huge, n_hot_copies
):
    schema = "review_id string, text string"
    reviews = [
        (f"r{n}", f'say "{n}",\nthen \\')
        for n in random.Random(3).sample(range(999), 200)
    ]
    export_reviews(make_df(spark, schema, [("earlier", "gone")]), str(tmp_path))
    with_duplicates = make_df(spark, schema, reviews * 2 + reviews[:1] * n_hot_copies)
    with logged(spark) as run:
        export_reviews(with_duplicates, str(tmp_path))
    assert run.most_rows_written_by_a_task() <= 2 * len(reviews)
    files = sorted(tmp_path.glob("part-*.csv"))
    exported = []
    for file in files:
        with file.open(newline="") as handle:
            header, *rows = csv.reader(handle)
        assert header == ["review_id", "text"]
        exported += map(tuple, rows)
    assert len(files) > 1
    assert exported == sorted(reviews)


def test_export_shuffles_text_once(spark, tmp_path):
    rng = random.Random(4)
    reviews = [(f"r{n}", rng.randbytes(2000).hex()) for n in range(200)]
    with logged(spark) as run:
        export_reviews(
            make_df(spark, "review_id string, text string", reviews), str(tmp_path)
        )
    assert run.bytes_shuffled() < 1.2 * sum(len(text) for _, text in reviews)


def test_republishing_drops_stale_partitions(spark, tmp_path):
    df = make_df(spark, "state string, n int", [("NC", 1), ("WI", 2)])
    with using_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publish(df, str(tmp_path), "state", replace=True)
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "state=NC"))) == [
            (1,)
        ]
        republished = publish(
            df.filter(F.col("n") == 2), str(tmp_path), "state", replace=True
        )
    assert collect_sorted_rows(republished) == [("WI", 2)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        publish(df, str(tmp_path), "state")


@pytest.mark.parametrize("write", [write_csv, publish])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path), replace=True)
    assert (tmp_path / "notes.txt").read_text() == "keep me"
