"""Command-line interface. Each subcommand reads its inputs from paths and runs one job."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from secondbite.budget import Budget
from secondbite.cluster import SESSION_SETTINGS, is_local
from secondbite.functions.months import Month
from secondbite.ml.boosting import QUICK_RUN, Boosting
from secondbite.operators.labels import ROLLING_ANCHORS
from secondbite.operators.matrix import build_aligned_features, build_labelled_matrix
from secondbite.operators.messages import deduplicate_messages, append_feed_orders
from secondbite.operators.splits import sample_customers
from secondbite.operators.windows import HISTORY_START
from secondbite.plans import evaluation, ingest, model_search, rescore, rolling, train
from secondbite.plans.acceptance import check_acceptance
from secondbite.plans.exploration import write_exploration_report
from secondbite.plans.feature_checkpoint import save_feature_blocks
from secondbite.plans.predict import predict, read_rejected_lines
from secondbite.plans.release import release
from secondbite.schema import ORDER_FEED
from secondbite.sources.inputs import read_delivery, read_labels, read_orders
from secondbite.sources.model_store import load_latest_model, load_models
from secondbite.sources.stored import read_quarantined_labels, read_quarantined_orders
from secondbite.sources.versions import current_folder, read_report, write_report
from secondbite.streaming import jobs
from secondbite.streaming.feed import read_feed


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the trailing year, and export 5 percent of the customers as test files."""
    config = _build_boosting_config(args, train.FULL_RUN)
    train.train(spark, args.orders, args.labels, args.model, args.output, config)
    print(args.model or "the model was not saved")


def _run_predict(spark: SparkSession, args: Namespace) -> None:
    """Score the customers of delivered order files, and write the result as CSV."""
    print(
        predict(
            spark, args.orders, args.model, args.output, args.model_month, args.blend
        )
    )
    _report_quarantined_lines(read_rejected_lines(spark, args.output))


def _run_accept(spark: SparkSession, args: Namespace) -> int:
    """Check a model on delivered test files; the exit status is 1 if it may not be released."""
    raw_inputs = read_delivery(spark, args.orders), read_delivery(spark, args.labels)
    result = check_acceptance(
        *raw_inputs, load_latest_model(spark, args.model), args.report
    )
    checks = result.checks()
    for name, value in (result.summary.first().asDict() | checks).items():
        print(f"{name}: {value}")
    return 0 if all(checks.values()) else 1


def _run_release(spark: SparkSession, args: Namespace) -> int:
    """Ingest delivered files, train, and gate the new model; the exit status is 1 if it fails."""
    raw_inputs = read_delivery(spark, args.orders), read_delivery(spark, args.labels)
    release(*raw_inputs, args.output, _build_boosting_config(args, train.FULL_RUN))
    print(release_dir := current_folder(spark, args.output))
    checks = dict(read_report(spark, f"{release_dir}/gate", "checks").collect())
    for name, value in checks.items():
        print(f"{name}: {value}")
    return 0 if all(checks.values()) else 1


def _run_explore(spark: SparkSession, args: Namespace) -> None:
    """Write a profile of an order history and its labels."""
    print(
        write_exploration_report(
            *_read_orders_and_labels(spark, args), args.output, args.start
        )
    )
    read_report(spark, args.output, "summary").show(vertical=True)


def _run_ingest_orders(spark: SparkSession, args: Namespace) -> None:
    """Add new and corrected order files to a typed table, and quarantine their bad lines."""
    print(
        ingest.ingest_orders(
            read_delivery(spark, args.orders), args.output, args.replace
        )
    )
    _report_quarantined_lines(read_quarantined_orders(spark, args.output))


def _run_ingest_labels(spark: SparkSession, args: Namespace) -> None:
    """Turn label files into one label per customer, and quarantine the rest."""
    print(ingest.ingest_labels(read_delivery(spark, args.labels), args.output))
    _report_quarantined_lines(read_quarantined_labels(spark, args.output))


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Store the cleaned history by month."""
    print(
        ingest.publish_history(read_orders(spark, args.orders), args.output, args.start)
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Write the history as gzip CSV files."""
    print(ingest.export_history(read_orders(spark, args.orders), args.output))


def _run_features(spark: SparkSession, args: Namespace) -> None:
    """Save the ten feature blocks; a second run on the same orders adds only missing ones."""
    written_blocks = save_feature_blocks(
        read_orders(spark, args.orders), args.output, args.csv
    )
    print(f"wrote {len(written_blocks)} blocks to {args.output}")


def _run_search(spark: SparkSession, args: Namespace) -> None:
    """Compare linear, forest and boosted classifiers, and test the winner."""
    matrix = build_labelled_matrix(*_read_orders_and_labels(spark, args))
    if args.sample is not None:
        flagged_df = sample_customers(matrix.checkpointed().rows, args.sample)
        matrix = matrix.with_rows(
            flagged_df.filter("in_sample").select(matrix.rows.columns)
        )
    model_search.leaderboard(matrix, args.output).show()


def _run_tune(spark: SparkSession, args: Namespace) -> None:
    """Find the ten best classifier settings within a time budget."""
    budget = Budget(args.budget)
    matrix = build_labelled_matrix(*_read_orders_and_labels(spark, args))
    model_search.tune(matrix, budget, report_path=args.output).show(truncate=False)


def _run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Train with early stopping, save the model, and test and explain it on unseen customers."""
    model, rows = evaluation.train_and_evaluate(
        *_read_orders_and_labels(spark, args),
        args.model,
        f"{args.output}/quality",
        _build_boosting_config(args),
        args.balanced,
    )
    evaluation.explain_test_customers(rows, model, f"{args.output}/explanation")
    read_report(spark, f"{args.output}/quality", "test_quality").show()


def _run_explain(spark: SparkSession, args: Namespace) -> None:
    """Report why the latest model scores the customers of some orders as it does."""
    model = load_latest_model(spark, args.model)
    features = build_aligned_features(read_orders(spark, args.orders), model.features)
    evaluation.explain_customers(features, model, args.output)
    read_report(spark, args.output, "feature_importance").orderBy(
        "importance_rank"
    ).show()


def _run_rolling_training(spark: SparkSession, args: Namespace) -> None:
    """Train on past snapshots of the history: a model per anchor month, or one pooled model."""
    train_fn = (
        rolling.train_pooled_model if args.pooled else rolling.train_monthly_models
    )
    anchors = args.first_anchor.through(args.last_anchor)
    labels = read_labels(spark, args.fixed_labels) if args.fixed_labels else None
    train_fn(
        read_orders(spark, args.orders),
        args.model,
        args.output,
        _build_boosting_config(args),
        anchors,
        labels,
    )
    read_report(spark, args.output, "holdout_quality").show()


def _run_backtest(spark: SparkSession, args: Namespace) -> None:
    """Test every saved model on the customers of a feature checkpoint."""
    labels = read_labels(spark, args.labels)
    models = load_models(spark, args.model)
    backtest_df = rolling.backtest_on_checkpoint(spark, args.features, labels, models)
    write_report(spark, args.output, {"backtest": backtest_df})
    read_report(spark, args.output, "backtest").orderBy("model_month").show(len(models))


def _run_rescore(spark: SparkSession, args: Namespace) -> None:
    """Score one anchor month over history and feed, and merge it into the stored predictions."""
    messages = deduplicate_messages(spark.read.schema(ORDER_FEED).parquet(args.feed))
    orders = append_feed_orders(read_orders(spark, args.orders), messages)
    rescore.rescore_month(
        orders, load_latest_model(spark, args.model), args.anchor, args.output
    )


def _run_stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Land the feed in a table, each message exactly once."""
    jobs.land_orders(
        _read_feed_from_args(spark, args), args.output, args.every
    ).awaitTermination()


def _run_stream_trend(spark: SparkSession, args: Namespace) -> None:
    """Keep the daily order trend current from the feed."""
    jobs.track_daily_trend(
        _read_feed_from_args(spark, args), args.output, args.every
    ).awaitTermination()


def _run_stream_activity(spark: SparkSession, args: Namespace) -> None:
    """Keep each customer's lifetime totals current from the feed."""
    inputs = read_orders(spark, args.orders), _read_feed_from_args(spark, args)
    jobs.track_customer_activity(*inputs, args.output, args.every).awaitTermination()


def _run_stream_returns(spark: SparkSession, args: Namespace) -> None:
    """Mark the customers of an anchor month as returned when the feed shows them ordering."""
    inputs = read_orders(spark, args.orders), _read_feed_from_args(spark, args)
    jobs.track_returns(*inputs, args.anchor, args.output, args.every).awaitTermination()


def _run_stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Rescore customers as the feed brings their orders."""
    inputs = read_orders(spark, args.orders), _read_feed_from_args(spark, args)
    model = load_latest_model(spark, args.model)
    jobs.track_scores(
        *inputs, model, args.anchor, args.output, args.every
    ).awaitTermination()


def _report_quarantined_lines(quarantined_df: DataFrame) -> None:
    for reason, count in sorted(quarantined_df.groupBy("reason").count().collect()):
        print(f"lines set aside as {reason}: {count}", file=sys.stderr)


def _read_orders_and_labels(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, args.orders), read_labels(spark, args.labels)


def _read_feed_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_feed(spark, args.feed, args.files_per_batch)


def _build_boosting_config(
    args: Namespace, default_config: Boosting = Boosting()
) -> Boosting:
    cli_values = {field.name: getattr(args, field.name) for field in fields(Boosting)}
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(QUICK_RUN if args.quick else default_config, **overrides)


_OPTIONS = {
    "orders": {"required": True, "help": "path of the orders"},
    "labels": {"required": True, "help": "path of the labels"},
    "model": {"required": True, "help": "path of the models"},
    "features": {"required": True, "help": "path of a feature checkpoint"},
    "feed": {"required": True, "help": "folder of the feed's Parquet files"},
    "output": {"required": True, "help": "path to write below"},
    "anchor": {
        "required": True,
        "type": Month.parse,
        "help": "last month of the window, yyyy-MM",
    },
    "first-anchor": {
        "type": Month.parse,
        "default": ROLLING_ANCHORS[0],
        "help": "yyyy-MM",
    },
    "last-anchor": {
        "type": Month.parse,
        "default": ROLLING_ANCHORS[-1],
        "help": "yyyy-MM",
    },
    "fixed-labels": {
        "help": "path of labels to use at every anchor, instead of derived ones"
    },
    "start": {
        "type": date.fromisoformat,
        "default": HISTORY_START,
        "help": "first usable day",
    },
    "quick": {
        "action": "store_true",
        "help": "take large steps, so that training ends soon",
    },
    "model-month": {
        "type": Month.parse,
        "help": "use this model instead of the latest, yyyy-MM",
    },
    "blend": {
        "type": float,
        "help": "weight of the model against that of a year before, 0 to 1",
    },
    "report": {"default": "", "help": "path to write the outcome below"},
    "replace": {
        "action": "store_true",
        "help": "let changed files withdraw accepted orders",
    },
    "csv": {"action": "store_true", "help": "write CSV instead of Parquet"},
    "rounds": {"type": int, "help": "most boosting rounds"},
    "rate": {"type": float, "help": "learning rate"},
    "patience": {"type": int, "help": "rounds without a new best loss before stopping"},
    "depth": {"type": int, "help": "depth of each tree"},
    "balanced": {"action": "store_true", "help": "weight the classes to count equally"},
    "pooled": {"action": "store_true", "help": "train one model on all anchors"},
    "sample": {
        "type": Fraction,
        "help": "compare on this share of the customers, such as 0.05",
    },
    "budget": {
        "type": float,
        "default": model_search.BUDGET_SECONDS,
        "help": "seconds",
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; else catch up and end"
    },
    "files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most feed files in one batch",
    },
}
_BOOSTING_OPTIONS = "quick rounds rate patience depth"
_SNAPSHOT_OPTIONS = "first-anchor last-anchor fixed-labels"
_STREAM_OPTIONS = "feed output every files-per-batch"

_COMMANDS = {
    "train": (_run_train, f"orders labels model output {_BOOSTING_OPTIONS}"),
    "predict": (_run_predict, "orders model output model-month blend"),
    "accept": (_run_accept, "orders labels model report"),
    "release": (_run_release, f"orders labels output {_BOOSTING_OPTIONS}"),
    "explore": (_run_explore, "orders labels output start"),
    "ingest-orders": (_run_ingest_orders, "orders output replace"),
    "ingest-labels": (_run_ingest_labels, "labels output"),
    "publish": (_run_publish, "orders output start"),
    "export": (_run_export, "orders output"),
    "features": (_run_features, "orders output csv"),
    "search": (_run_search, "orders labels output sample"),
    "tune": (_run_tune, "orders labels output budget"),
    "evaluate": (
        _run_evaluate,
        f"orders labels model output balanced {_BOOSTING_OPTIONS}",
    ),
    "explain": (_run_explain, "orders model output"),
    "roll": (
        _run_rolling_training,
        f"orders model output pooled {_SNAPSHOT_OPTIONS} {_BOOSTING_OPTIONS}",
    ),
    "backtest": (_run_backtest, "features labels model output"),
    "rescore": (_run_rescore, "orders feed model anchor output"),
    "stream-orders": (_run_stream_orders, _STREAM_OPTIONS),
    "stream-trend": (_run_stream_trend, _STREAM_OPTIONS),
    "stream-activity": (_run_stream_activity, f"orders {_STREAM_OPTIONS}"),
    "stream-returns": (_run_stream_returns, f"orders anchor {_STREAM_OPTIONS}"),
    "stream-scores": (_run_stream_scores, f"orders model anchor {_STREAM_OPTIONS}"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status. Cluster settings come from spark-submit."""
    parser = ArgumentParser(
        prog="secondbite", description="Customer-return analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("secondbite").setLevel(logging.INFO)
    return args.run(_create_spark_session(args.command), args) or 0


def _create_spark_session(command: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"secondbite {command}").config(
        map=SESSION_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    # In local mode, Spark's default of 200 shuffle partitions is mostly overhead.
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
