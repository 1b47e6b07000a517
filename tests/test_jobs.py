"""End-to-end tests for the batch jobs and CLI, using synthetic raw input files."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from starsift.cli import main
from starsift.jobs import load, migration, mirror, updates
from starsift.plans import storage_sql
from starsift.plans.dataset import Dataset
from starsift.reports.words import word_clouds
from starsift.sources.store import Store
from starsift.sources.tables import BUSINESS, CORE_TABLES, INCOME, REVIEW, USER
from tests.odd_data import write_dataset
from tests.support import (
    assert_matches_sql,
    make_feed_df,
    make_feed_row,
    get_executed_plan,
    collect_sorted_rows,
    stopping_at,
)

INCOME_CSV = """\
id,id2,GEO.display-label,a,b,c,d,code
Id,Id2,Geography,a,b,c,d,Income
1,1,"Green County, Wisconsin",,,,,52000,9,and,more
2,2,"Green Lake County, Wisconsin",,,,,58000.9
3,3,"Wake County, North Carolina",,,,,(X)
"""

ZIP_CSV = """\
county,"zip_code",state
Green,03566,WI
Green Lake,54941,WI
Wake,27601,NC
"""


def business(business_id, postal_code, **overrides):
    defaults = {"state": "WI", "is_open": 1, "categories": "Pizza, Restaurants"}
    return {
        "business_id": business_id,
        "postal_code": postal_code,
        **defaults,
        **overrides,
    }


def review(review_id, business_id, text):
    return {
        "review_id": review_id,
        "business_id": business_id,
        "text": text,
        "stars": 5.0,
    }


JSON_DUMPS = {
    "business.json": [
        business("green", "03566", attributes={"RestaurantsPriceRange2": "2"}),
        business("lake", "54941", attributes="None"),
        business("closed", "03566", is_open=0),
    ],
    "review.json": [
        review("r1", "green", "The pizzas were amazing!\nBest Pizza."),
        review("r1", "green", "The pizzas were amazing!\nBest Pizza."),
        review("r2", "green", "Slow, plain pizza"),
        review("r3", "green", None),
        review("r4", "lake", "Nice view"),
        review("r5", "closed", "Shut"),
        review("r6", None, "Lost"),
    ],
    "user.json": [
        {"user_id": "u1", "review_count": 3, "friends": ["u2"]},
        {"user_id": "u2"},
    ],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    files = {
        name: "\n".join(map(json.dumps, rows)) for name, rows in JSON_DUMPS.items()
    }
    files |= {"income.csv": INCOME_CSV, "zip_codes.csv": ZIP_CSV}
    files["lemmas.txt"] = "pizza pizzas\tPizza\nbe were"
    corpus = list(
        enumerate([(-1, "the best pizzas"), (1, "slow, plain"), (1, "plain soup")] * 40)
    )
    files["labels.txt"] = "\n".join(
        f"{n} 1 5.0 {label} 2014-1-1" for n, (label, _) in corpus
    )
    files["texts.txt"] = "header\n" + "\n".join(
        f"{n} 1 2014-1-1 {text}" for n, (_, text) in corpus
    )
    for name, content in files.items():
        (input_dir / name).write_text(content)
    return str(input_dir)


@pytest.fixture(scope="module")
def loaded(spark, inputs, tmp_path_factory):
    """Populate a store with the CLI load command and return its path."""
    path = str(tmp_path_factory.mktemp("loaded"))
    main(["load", *load.DumpPaths.under(inputs), "--store", path])
    return path


def read_core_tables(store):
    return [collect_sorted_rows(store.read(spec)) for spec in CORE_TABLES]


def read_csv_rows(directory):
    files = sorted(Path(directory).glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_load_populates_core_tables(spark, loaded):
    store = Store(spark, loaded)
    assert collect_sorted_rows(store.read(INCOME)) == [
        ("03566", "wi", "green", 58000),
        ("27601", "nc", "wake", None),
    ]
    assert collect_sorted_rows(store.read(BUSINESS).select("b_id", "pricerange")) == [
        ("green", 2),
        ("lake", 0),
    ]
    assert collect_sorted_rows(
        store.read(REVIEW).select("review_id", "zip_code", "r_stars")
    ) == [(review_id, "03566", 5) for review_id in ("r1", "r2", "r3")]
    assert collect_sorted_rows(store.read(USER)) == [
        ("u1", None, 3, None),
        ("u2", None, None, None),
    ]


def test_full_county_names_option_matches_multi_word_counties(spark, inputs, tmp_path):
    main(
        ["load", "--input-dir", inputs, "--store", str(tmp_path), "--full-county-names"]
    )
    store = Store(spark, str(tmp_path))
    incomes = dict(store.read(INCOME).select("county", "avg_income").collect())
    assert incomes == {"green": 52000, "green lake": 58000, "wake": None}
    assert store.read(REVIEW).count() == 4


@pytest.mark.parametrize("n_paths", [1, 4, 6])
def test_load_requires_zero_or_five_paths(capsys, n_paths):
    with pytest.raises(SystemExit):
        main(["load", *["path"] * n_paths])
    assert "usage: starsift load" in capsys.readouterr().err


def test_load_recovers_from_failure_at_each_write(spark, inputs, loaded, store):
    paths = load.DumpPaths.under(inputs)
    for spec in CORE_TABLES:
        with stopping_at(spec.name):
            load.run_load(store, paths)
    load.run_load(store, paths)
    assert read_core_tables(store) == read_core_tables(Store(spark, loaded))


def test_merge_is_idempotent_and_compaction_preserves_rows(
    spark, inputs, tmp_path, capsys
):
    feed = [
        (2, "2018-07-01", "review", review("r2", "green", "Edited")),
        (1, "2018-07-01", "review", review("r2", "green", "Outdated")),
        (3, "2018-07-02", "review", review("r2", "closed", "Not kept")),
        (4, "2018-07-02", "business", business("green", "03566", is_open=0)),
        (5, "2018-07-02", "user", {"user_id": "u1"}),
    ]
    data_dir = write_dataset(
        tmp_path / "data", {"feed_lines": [make_feed_row(*row) for row in feed]}
    )
    store = Store(spark, path := str(tmp_path / "store"))
    load.run_load(store, load.DumpPaths.under(inputs))
    main(["merge", data_dir, "--store", path])
    merged = read_core_tables(store)
    assert ("r2", "Edited") in collect_sorted_rows(
        store.read(REVIEW).select("review_id", "review")
    )
    assert ("green", 2) in collect_sorted_rows(
        store.read(BUSINESS).select("b_id", "pricerange")
    )
    assert ("u1", None, None, None) in collect_sorted_rows(store.read(USER))
    main(["merge", data_dir, "--store", path])
    main(["compact", "--store", path])
    assert read_core_tables(store) == merged
    main(["superseded", "--store", path])
    assert f"{path}/review/" in capsys.readouterr().out


def test_merge_users_supports_custom_signup_field(spark, store, caplog):
    feed = make_feed_df(
        spark, [(1, "2018-07-01", "user", {"user_id": "u", "joined": "2015-03-01"})]
    )
    updates.merge_users(store, feed, signup_field="joined")
    assert store.read(USER).first().member_since == date(2015, 3, 1) and not caplog.text
    updates.merge_users(store, feed)
    assert "no user has a date in 'member_since'" in caplog.text


def test_add_market_matches_full_load_and_is_idempotent(
    spark, inputs, loaded, tmp_path
):
    options = ["--input-dir", inputs, "--store", str(tmp_path)]
    main(["load", *options, "--state", "North Carolina=NC"])
    assert Store(spark, str(tmp_path)).read(BUSINESS).isEmpty()
    for _ in range(2):
        main(["add-market", *options, "--state", "Wisconsin=WI", "--category", "Pizza"])
        assert read_core_tables(Store(spark, str(tmp_path))) == read_core_tables(
            Store(spark, loaded)
        )


def test_migration_is_restartable(spark, loaded, tmp_path, caplog):
    command = ["migrate", str(tmp_path), "--store", loaded, "--target-format", "orc"]
    with stopping_at(REVIEW.name):
        main(command)
    main(command)
    assert read_core_tables(Store(spark, str(tmp_path))) == read_core_tables(
        Store(spark, loaded)
    )
    assert "user.member_since is null in every row" in caplog.text


def test_migration_fails_if_target_format_is_lossy(spark, loaded, tmp_path):
    # CSV is read line by line by default, so a review containing a newline is split across rows.
    with pytest.raises(RuntimeError, match="copy of review differs"):
        migration.migrate(Store(spark, loaded), Store(spark, str(tmp_path), "csv"))


def test_scoring_and_dashboards_use_model_saved_by_training(
    spark, inputs, loaded, tmp_path
):
    model_path = str(tmp_path / "model")
    export_path = str(tmp_path / "export")
    main(
        [
            "train",
            model_path,
            "--labels",
            f"{inputs}/labels.txt",
            "--texts",
            f"{inputs}/texts.txt",
        ]
    )
    main(["score", model_path, export_path, "--store", loaded])
    first, second, third = read_csv_rows(export_path)
    assert (first["review"], first["prediction"]) == (
        "The pizzas were amazingBest Pizza",
        "0.0",
    )
    assert (second["review"], second["prediction"]) == ("Slow, plain pizza", "1.0")
    assert (third["review_id"], third["review"]) == ("r3", "")

    main(["dashboards", model_path, str(tmp_path), "--store", loaded])
    n_flagged = [first["prediction"], third["prediction"]].count("0.0")
    deceptive_vs_genuine = spark.read.parquet(str(tmp_path / "deceptive_vs_genuine"))
    assert collect_sorted_rows(deceptive_vs_genuine) == [
        ("green", 3, 3, 0, n_flagged, 0)
    ]
    assert spark.read.parquet(str(tmp_path / "review_facts" / "state=WI")).count() == 3
    assert spark.read.parquet(str(tmp_path / "moderation_queue")).count() == 3


def test_word_cloud_counts_terms_for_stored_business(inputs, loaded, tmp_path):
    options = ["--store", loaded, "--lemmas", f"{inputs}/lemmas.txt", "--size", "2"]
    for business_id, counts in [
        ("green", {"pizza": "3", "Slow": "1"}),
        ("unknown", {}),
    ]:
        main(
            ["word-cloud", business_id, *options, "--csv", str(tmp_path / business_id)]
        )
        assert {
            row["term"]: row["n"] for row in read_csv_rows(tmp_path / business_id)
        } == counts


def test_word_cloud_pushes_down_business_filter(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    cloud = word_clouds(data["reviews"], data.lexicon(), ["b3"])
    assert "EqualTo(business_id,b3)" in get_executed_plan(cloud)


def test_query_command_writes_parquet(spark, odd_dir, tmp_path):
    path = str(tmp_path / "result")
    main(["query", "export_reviews_csv", odd_dir, "--parquet", path])
    assert_matches_sql(
        spark.read.parquet(path), storage_sql.EXPORT_REVIEWS_CSV, odd_dir
    )


def test_each_feed_line_is_routed_exactly_once(spark, odd_dir, tmp_path):
    feed = Dataset(spark, odd_dir)["feed_lines"]
    updates.route_feed_lines(feed, path := str(tmp_path / "lines"))
    routed = spark.read.parquet(path)
    assert collect_sorted_rows(routed.select(*feed.columns)) == collect_sorted_rows(
        feed
    )
    assert routed.filter("outcome <> if(reason IS NULL, kind, 'quarantine')").isEmpty()


def test_incremental_load_resumes_from_ledger_after_mid_step_failures(
    spark, odd_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    data = Dataset(spark, odd_dir)
    mirror.bootstrap_mirrors(store, data["reviews"], data.businesses, data["reviewers"])
    for table, after_write in [
        ("feed_ledger", True),
        ("all_users", False),
        ("feed_ledger", False),
    ]:
        with stopping_at(table, after_write):
            mirror.apply_feed(store, data["feed_lines"])
    main(["mirror", odd_dir, "--store", str(tmp_path), "--through", "2018-03-11"])
    assert max(collect_sorted_rows(store.read(mirror.LEDGER)))[0] == date(2018, 3, 11)
    main(["mirror", odd_dir, "--store", str(tmp_path)])
    assert_matches_sql(
        store.read(mirror.LEDGER), storage_sql.RESUME_INCREMENTAL_LOAD, odd_dir
    )
    assert_matches_sql(
        store.read(mirror.MIRRORS["user"]), storage_sql.UPSERT_REVIEWERS, odd_dir
    )

    paths_before_rerun = sorted(tmp_path.rglob("*"))
    main(["mirror", odd_dir, "--store", str(tmp_path)])
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun


def test_late_arriving_lines_for_processed_day_are_applied(spark, store):
    def make_user_line(line_id, day, user_id):
        return (
            line_id,
            f"2018-07-0{day}",
            "user",
            {"user_id": user_id, "review_count": line_id},
        )

    on_time = [make_user_line(1, 1, "a"), make_user_line(2, 2, "a")]
    late = [make_user_line(3, 1, "a"), make_user_line(4, 1, "b")]
    for lines in (on_time, on_time + late):
        mirror.apply_feed(store, make_feed_df(spark, lines))
    users = store.read(mirror.MIRRORS["user"]).select("user_id", "review_count")
    assert collect_sorted_rows(users) == [("a", 2), ("b", 4)]
    assert [row[2:] for row in collect_sorted_rows(store.read(mirror.LEDGER))] == [
        (3, 0, 2, 1),
        (1, 0, 0, 1),
    ]
