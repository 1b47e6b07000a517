"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.geography import DEFAULT_MARKET, Market
from starsift.functions.ratings import HIGH_STARS, LOW_STARS, PERIODS
from starsift.jobs import (
    dashboards,
    load,
    markets,
    migration,
    mirror,
    scoring,
    training,
    updates,
)
from starsift.operators.classifier import DEFAULT_SETTINGS, Settings, load_model
from starsift.operators.evaluation import evaluate_holdout, has_both_classes
from starsift.operators.examples import labelled_examples
from starsift.operators.restaurants import rename_to_dump_columns
from starsift.operators.terms import CLOUD_SIZE, Lexicon
from starsift.plans.catalog import PLANS
from starsift.plans.dataset import Dataset
from starsift.reports.fields import audit_fields
from starsift.reports.words import word_clouds
from starsift.scratch import materialize
from starsift.session import build_session
from starsift.sources import dumps
from starsift.sources.corpus import read_labels, read_texts
from starsift.sources.dumps import read_lines
from starsift.sources.exports import publish, write_csv
from starsift.sources.lemmas import english_stop_words, lemma_dictionary
from starsift.sources.records import SIGNUP_FIELD
from starsift.sources.store import KEEP_SUPERSEDED, Store
from starsift.sources.tables import REVIEW
from starsift.streaming import classification, ingest, refresh, totals
from starsift.streaming.runner import StreamRunner

_PREVIEW_ROWS = 100
_INPUT_PATHS_METAVAR = "INCOME ZIP BUSINESS REVIEW USER"

# Each entry starts a job given the runner, the dataset and a function that streams a table.
_STREAMS = {
    "review-upserts": lambda runner, dataset, read_stream: ingest.start_review_upserts(
        runner, read_stream("feed_lines"), dataset.restaurant_zip_codes
    ),
    "feed-health": lambda runner, dataset, read_stream: ingest.start_feed_health(
        runner, read_stream("feed_lines")
    ),
    "term-counts": lambda runner, dataset, read_stream: totals.start_term_counts(
        runner, read_stream("reviews"), dataset.lexicon()
    ),
    "monthly-ratings": lambda runner, dataset, read_stream: totals.start_monthly_ratings(
        runner, read_stream("reviews"), dataset.restaurants
    ),
    "current-ratings": lambda runner, dataset, read_stream: totals.start_current_ratings(
        runner, read_stream("feed_lines"), dataset["reviews"]
    ),
    "scoring": lambda runner, dataset, read_stream: classification.start_scoring(
        runner, read_stream("feed_lines"), load_model(runner.store.path("model"))
    ),
    "label-join": lambda runner, dataset, read_stream: classification.start_label_join(
        runner, read_stream("content_lines"), read_stream("label_lines")
    ),
    "refitting": lambda runner, dataset, read_stream: refresh.start_refitting(
        runner, read_stream("content_lines"), read_stream("label_lines")
    ),
    "live-scoring": lambda runner, dataset, read_stream: refresh.start_live_scoring(
        runner, read_stream("feed_lines")
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. Invalid arguments print the usage before Spark is started."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(f"starsift {args.command}"), args)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the raw dumps into the four keyed tables."""
    store = _store(spark, args)
    load.run_load(
        store,
        _resolve_dump_paths(args),
        args.full_county_names,
        args.signup_field,
        _build_market(args),
    )
    load.row_counts(store).show()


def _add_market(spark: SparkSession, args: Namespace) -> None:
    """Extend a loaded store with further states or another category, and show what it gained."""
    paths = _resolve_dump_paths(args)
    markets.add_market(
        _store(spark, args),
        _build_market(args),
        dumps.read_income_csv(spark, paths.income),
        dumps.read_zip_csv(spark, paths.zip_codes),
        dumps.read_business_dump(spark, paths.businesses),
        dumps.read_review_dump(spark, paths.reviews),
    ).orderBy("table_name", "state").show(_PREVIEW_ROWS)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy the four tables to another store, verify every row, and show a profile of the copy."""
    target = Store(spark, args.target, args.target_format, dict(args.target_option))
    migration.migrate(_store(spark, args), target).show(_PREVIEW_ROWS)


def _audit_fields(spark: SparkSession, args: Namespace) -> None:
    """Show which JSON fields of a dataset's feed are missing, unexpected or ill-typed."""
    _output_result(
        audit_fields(Dataset(spark, args.data_dir)["feed_lines"], args.signup_field),
        args,
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a dataset's feed lines into the loaded tables."""
    store = _store(spark, args)
    feed = Dataset(spark, args.data_dir)["feed_lines"]
    updates.merge_users(store, feed, args.signup_field)
    updates.merge_restaurants(store, feed, _build_market(args))
    updates.merge_reviews(store, feed)
    if args.file_lines:
        updates.route_feed_lines(feed, args.file_lines).groupBy("reason").count().show()
    load.row_counts(store).show()


def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Bring unfiltered copies of the dumps up to date from the feed, and show the ledger."""
    store = _store(spark, args)
    dataset = Dataset(spark, args.data_dir)
    mirror.bootstrap_mirrors(
        store, dataset["reviews"], dataset.businesses, dataset["reviewers"]
    )
    options = {"max_steps": args.max_steps, "signup_field": args.signup_field}
    mirror.apply_feed(store, dataset["feed_lines"], args.through, **options)
    store.read(mirror.LEDGER).orderBy(F.desc("day"), "kind").show(_PREVIEW_ROWS)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the upserts of each table into one folder. No other job may be writing."""
    for table in _store(spark, args).tables():
        table.compact()


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table needs any more, for a retention job to delete."""
    for table in _store(spark, args).tables():
        for path in table.superseded():
            print(path)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the classifier from the two corpus files and save it."""
    texts = read_texts(read_lines(spark, args.texts))
    labels = read_labels(read_lines(spark, args.labels))
    examples = materialize(
        labelled_examples(texts, labels, args.match_product), "examples"
    )
    if not has_both_classes(examples):
        raise SystemExit("the corpus needs both deceptive and genuine examples")
    if args.tune:
        grid = [
            replace(trial, n_partitions=args.partitions)
            for trial in training.DEFAULT_GRID
        ]
        training.tune_and_save(examples, args.model, grid).show()
    else:
        settings = Settings(
            args.reg,
            args.deceptive_weight,
            args.elastic_net,
            args.max_iterations,
            args.partitions,
        )
        training.train_and_save(examples, args.model, settings)
        evaluate_holdout(
            training.score_holdout(load_model(args.model), examples)
        ).show()


def _score(spark: SparkSession, args: Namespace) -> None:
    """Classify every stored review with a saved model and export the result as CSV."""
    scoring.export_scored_reviews(_store(spark, args), args.model, args.export)


def _dashboards(spark: SparkSession, args: Namespace) -> None:
    """Put a saved model into service, and write the moderation queue and all dashboard tables."""
    store = _store(spark, args)
    dashboards.deploy_model(
        store, args.model, args.output, args.period, args.high, args.low
    )
    dashboards.publish_rating_dashboards(store, args.output, args.period)


def _word_cloud(spark: SparkSession, args: Namespace) -> None:
    """Find the most frequent terms in the stored reviews of some businesses, or of each."""
    dictionary = (
        lemma_dictionary(read_lines(spark, args.lemmas)) if args.lemmas else None
    )
    if args.stop_words:
        stop_words = read_lines(spark, args.stop_words).select(
            F.trim("line").alias("word")
        )
    else:
        stop_words = english_stop_words(spark)
    lexicon = Lexicon(dictionary, stop_words, args.lowercase, args.keep_breaks)
    reviews = rename_to_dump_columns(_store(spark, args).read(REVIEW))
    _output_result(
        word_clouds(reviews, lexicon, args.business_ids or None, args.size), args
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a dataset folder."""
    plan = PLANS[args.name]
    if args.model:
        if "model_path" not in inspect.signature(plan).parameters:
            raise SystemExit(f"{args.name} does not use a saved model")
        plan = partial(plan, model_path=args.model)
    _output_result(plan(spark, args.data_dir), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the files that arrive in a dataset's table folders."""
    dataset = Dataset(spark, args.data_dir)
    runner = StreamRunner(_store(spark, args), args.interval)
    read_stream = partial(dataset.stream, files_per_batch=args.files_per_batch)
    _STREAMS[args.job](runner, dataset, read_stream).awaitTermination()


def _store(spark: SparkSession, args: Namespace) -> Store:
    return Store(
        spark, args.store, args.format, dict(args.option), args.keep_superseded
    )


def _resolve_dump_paths(args: Namespace) -> load.DumpPaths:
    return (
        load.DumpPaths(*args.paths)
        if args.paths
        else load.DumpPaths.under(args.input_dir)
    )


def _build_market(args: Namespace) -> Market:
    return Market(dict(args.state) or DEFAULT_MARKET.states, args.category)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.parquet:
        publish(result, args.parquet)
    elif args.csv:
        write_csv(result, args.csv)
    else:
        result.show(_PREVIEW_ROWS, truncate=60)


class _InputPathsAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if len(values) not in (0, 5):
            parser.error(f"give no paths or five: {_INPUT_PATHS_METAVAR}")
        setattr(namespace, self.dest, values)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starsift", description="Restaurant review analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    kv_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    store = ArgumentParser(add_help=False)
    store.add_argument(
        "--store", default="store", help="folder of the keyed tables (%(default)s)"
    )
    store.add_argument("--format", help="file format of a new store (parquet)")
    store.add_argument(
        "--option", **kv_kwargs, help="an option of that format's reader and writer"
    )
    store.add_argument(
        "--keep-superseded",
        type=int,
        default=KEEP_SUPERSEDED,
        help="how many of this run's superseded folders a table keeps (%(default)s)",
    )
    inputs = ArgumentParser(add_help=False)
    inputs.add_argument(
        "paths", nargs="*", action=_InputPathsAction, help=_INPUT_PATHS_METAVAR
    )
    inputs.add_argument(
        "--input-dir", default=".", help="where they lie if no paths are given"
    )
    market = ArgumentParser(add_help=False)
    market.add_argument(
        "--state", **kv_kwargs, help="a state to cover, such as Vermont=VT"
    )
    market.add_argument(
        "--category", default=DEFAULT_MARKET.category, help="(%(default)s)"
    )
    signup = ArgumentParser(add_help=False)
    signup.add_argument(
        "--signup-field", default=SIGNUP_FIELD, help="JSON name of the sign-up day"
    )
    output = ArgumentParser(add_help=False)
    formats = output.add_mutually_exclusive_group()
    formats.add_argument(
        "--parquet", metavar="DIR", help="write to this new Parquet folder"
    )
    formats.add_argument("--csv", metavar="DIR", help="write to this new CSV folder")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, epilog: str = ""
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("load", _load, inputs, store, market, signup)
    add_arg(
        "--full-county-names",
        action="store_true",
        help="also match counties of several words",
    )

    add_command("add-market", _add_market, inputs, store, market)

    add_arg = add_command("migrate", _migrate, store)
    add_arg("target", help="folder of the other store")
    add_arg("--target-format", help="its file format, such as orc")
    add_arg(
        "--target-option",
        **kv_kwargs,
        help="an option of that format's reader and writer",
    )

    add_arg = add_command("audit-fields", _audit_fields, signup, output)
    add_arg("data_dir")

    add_arg = add_command("merge", _merge, store, market, signup)
    add_arg("data_dir")
    add_arg(
        "--file-lines",
        metavar="DIR",
        help="also file the lines here, by kind or as quarantined",
    )

    add_arg = add_command("mirror", _mirror, store, signup)
    add_arg("data_dir")
    yesterday = date.today() - timedelta(days=1)
    add_arg(
        "--through",
        type=date.fromisoformat,
        default=yesterday,
        help="last day (yesterday)",
    )
    add_arg("--max-steps", type=int, help="stop after this many steps of seven days")

    add_command("compact", _compact, store)
    add_command("superseded", _list_superseded, store)

    add_arg = add_command("train", _train)
    add_arg("model", help="folder in which to save the model")
    add_arg("--labels", default="labels.txt", help="the label file (%(default)s)")
    add_arg("--texts", default="texts.txt", help="the text file (%(default)s)")
    add_arg(
        "--match-product",
        action="store_true",
        help="pair texts and labels by product too",
    )
    add_arg(
        "--tune", action="store_true", help="choose the settings by cross-validation"
    )
    add_arg("--reg", type=float, default=DEFAULT_SETTINGS.reg)
    add_arg("--elastic-net", type=float, default=DEFAULT_SETTINGS.elastic_net)
    add_arg("--deceptive-weight", type=int, default=DEFAULT_SETTINGS.deceptive_weight)
    add_arg("--max-iterations", type=int, default=DEFAULT_SETTINGS.max_iterations)
    add_arg(
        "--partitions",
        type=int,
        default=DEFAULT_SETTINGS.n_partitions,
        help="solver tasks",
    )

    add_arg = add_command("score", _score, store)
    add_arg("model", help="folder of the saved model")
    add_arg("export", help="folder for the CSV files")

    add_arg = add_command("dashboards", _dashboards, store)
    add_arg("model", help="folder of the saved model")
    add_arg("output", help="folder for the Parquet tables")
    add_arg("--period", choices=PERIODS, default="year")
    add_arg(
        "--high",
        type=int,
        default=HIGH_STARS,
        help="fewest stars that are praise (%(default)s)",
    )
    add_arg(
        "--low",
        type=int,
        default=LOW_STARS,
        help="most stars that are blame (%(default)s)",
    )

    add_arg = add_command("word-cloud", _word_cloud, store, output)
    add_arg(
        "business_ids", nargs="*", help="put -- before an id that starts with a dash"
    )
    add_arg("--lemmas", help="lemma dictionary file; without it words stay as they are")
    add_arg(
        "--stop-words",
        help="file with a word per line; by default Spark's English list",
    )
    add_arg("--size", type=int, default=CLOUD_SIZE)
    add_arg("--lowercase", action="store_true", help="count Pizza and pizza as one")
    add_arg("--keep-breaks", action="store_true", help="let line breaks separate words")

    query_help = "\n".join(f"  {name:32}{plan.__doc__}" for name, plan in PLANS.items())
    add_arg = add_command("query", _query, output, epilog=f"queries:\n{query_help}")
    add_arg("name", choices=PLANS, metavar="name")
    add_arg("data_dir")
    add_arg(
        "--model",
        help="folder of a saved model; without it the default model is trained first",
    )

    add_arg = add_command(
        "stream",
        _stream,
        store,
        epilog="The scoring job uses the model in STORE/model.",
    )
    add_arg("job", choices=_STREAMS)
    add_arg("data_dir")
    add_arg(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    add_arg("--files-per-batch", type=int, default=1000)
    return parser
