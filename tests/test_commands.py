"""End-to-end CLI tests that pass each command's output to the next command."""

import csv
from pathlib import Path

import numpy as np
import pytest

from secondbite.cli import main
from secondbite.plans.predict import read_predictions
from secondbite.plans.rescore import prediction_table
from secondbite.queries import files_sql, streams_sql
from secondbite.schema import ORDER_COLUMNS, PREDICTIONS
from secondbite.sources.model_store import load_models
from secondbite.sources.tables import read_table, return_labels, table_path
from secondbite.sources.versions import current_folder, read_report
from secondbite.streaming import jobs
from tests.support import assert_same_rows, order, run_sql


def run(command, *flags, **options):
    arguments = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([command, *flags, *arguments])


def test_train_predict_and_accept_on_csv_files(
    spark, larger_folder, tmp_path, capsys, caplog
):
    orders = tmp_path / "orders"
    model = tmp_path / "model"
    holdout = tmp_path / "holdout"
    run("export", orders=table_path(larger_folder, "food_orders"), output=orders)
    labels = tmp_path / "labels.csv.gz"
    return_labels(spark, larger_folder).toPandas().to_csv(labels, index=False)

    assert (
        run(
            "train",
            "--quick",
            orders=orders,
            labels=labels,
            model=model,
            output=holdout,
        )
        == 0
    )
    last_round = max(
        read_report(spark, f"{model}/training", "validation_curve").collect()
    )
    assert (
        last_round.stops_here and f"after round {last_round.round_no}," in caplog.text
    )
    assert load_models(spark, str(model))[0].trees[-1].round_no == last_round.round_no
    test_dir = Path(current_folder(spark, str(holdout)))
    test_orders = test_dir / "orders"
    test_labels = test_dir / "labels"
    assert (
        run("predict", orders=test_orders, model=model, output=tmp_path / "result") == 0
    )

    def read_csv_records(folder):
        files = Path(folder).glob("*.csv")
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    predictions = read_csv_records(capsys.readouterr().out.splitlines()[-1])
    holdout_ids = sorted(row["customer_id"] for row in read_csv_records(test_labels))
    assert list(predictions[0]) == PREDICTIONS.names
    assert sorted(row["customer_id"] for row in predictions) == holdout_ids
    assert run("accept", orders=test_orders, labels=test_labels, model=model) == 0


def test_ingest_publish_and_evaluate(spark, awkward_folder, tmp_path):
    raw, history, labels, report = (
        tmp_path / name for name in ("raw", "history", "labels", "out")
    )
    run(
        "ingest-orders",
        orders=table_path(awkward_folder, "order_csv_lines"),
        output=raw,
    )
    run(
        "ingest-labels",
        labels=table_path(awkward_folder, "label_csv_lines"),
        output=labels,
    )
    run("publish", orders=raw, output=history)
    run(
        "evaluate",
        orders=history,
        labels=labels,
        model=tmp_path / "m",
        output=report,
        rounds=1,
    )
    run("explain", orders=history, model=tmp_path / "m", output=tmp_path / "why")
    run("explore", orders=history, labels=labels, output=tmp_path / "profile")

    summary = read_report(spark, str(tmp_path / "profile"), "summary").first()
    assert summary.n_orders == len(
        run_sql(awkward_folder, files_sql.INGEST_ORDER_FILES)
    )
    assert summary.n_labelled == len(
        run_sql(awkward_folder, files_sql.INGEST_LABEL_FILES)
    )
    test_set_size = (
        read_report(spark, f"{report}/quality", "test_quality").first().n_customers
    )
    assert (
        read_report(spark, f"{report}/explanation", "top_reasons").count()
        == 3 * test_set_size
    )
    assert (
        read_report(spark, f"{report}/explanation", "feature_importance").count() > 55
    )
    assert (
        read_report(spark, str(tmp_path / "why"), "top_reasons").count()
        > 3 * test_set_size
    )
    summary = read_report(spark, f"{report}/explanation", "value_summary")
    assert {
        row[1] for row in summary.groupBy("feature").sum("n_customers").collect()
    } == {test_set_size}


def test_predict_with_older_model_and_blending(spark, awkward_folder, tmp_path):
    def predict_probabilities(day, **options):
        values = ",".join(map(str, order("a", day).values()))
        orders = tmp_path / f"{day}.csv"
        output = str(tmp_path / "result")
        orders.write_text(f"{','.join(ORDER_COLUMNS)}\n{values}")
        run("predict", orders=orders, model=awkward_folder, output=output, **options)
        return np.array([row[2] for row in read_predictions(spark, output).collect()])

    recent_probs = predict_probabilities("2017-07-05")
    older_probs = predict_probabilities("2017-07-05", model_month="2016-07")
    assert (recent_probs != older_probs).all()
    assert predict_probabilities("2017-07-05", blend=0.75) == pytest.approx(
        0.75 * recent_probs + 0.25 * older_probs
    )
    assert predict_probabilities("2017-05-05", blend=0.75) == predict_probabilities(
        "2017-05-05"
    )


def test_release_exit_code_reflects_quality_checks(spark, awkward_folder, tmp_path):
    orders, labels = (
        table_path(awkward_folder, f"{prefix}_csv_lines")
        for prefix in ("order", "label")
    )
    exit_code = run("release", orders=orders, labels=labels, output=tmp_path, rounds=1)

    checks_df = read_report(
        spark, f"{current_folder(spark, str(tmp_path))}/gate", "checks"
    )
    assert exit_code == (0 if all(row.passed for row in checks_df.collect()) else 1)


@pytest.mark.parametrize(
    "command, options, read, sql",
    [
        ("stream-orders", [], jobs.read_landed_orders, "STREAM_ORDER_INGEST"),
        ("stream-trend", [], jobs.daily_trend, "STREAM_DAILY_ORDER_TREND"),
        (
            "stream-activity",
            ["orders"],
            jobs.read_customer_activity,
            "STREAM_CUSTOMER_ACTIVITY",
        ),
        (
            "stream-returns",
            ["orders", "anchor"],
            jobs.read_returns,
            "STREAM_RETURN_LABELS",
        ),
    ],
)
def test_stream_command_processes_all_available_input(
    spark, awkward_folder, tmp_path, command, options, read, sql
):
    feed = str(tmp_path / "feed")
    output = str(tmp_path / "job")
    read_table(spark, awkward_folder, "order_feed").repartition(2).write.parquet(feed)
    option_values = {
        "orders": table_path(awkward_folder, "food_orders"),
        "anchor": "2017-02",
    }
    command_options = {name: option_values[name] for name in options}
    run(command, feed=feed, output=output, files_per_batch=1, **command_options)

    assert_same_rows(
        read(spark, output), run_sql(awkward_folder, getattr(streams_sql, sql))
    )


def test_roll_and_backtest(spark, awkward_folder, tmp_path):
    orders, labels = (
        table_path(awkward_folder, name) for name in ("food_orders", "return_labels")
    )
    model, features, report = (
        str(tmp_path / name) for name in ("model", "features", "report")
    )
    run(
        "roll",
        orders=orders,
        model=model,
        output=report,
        last_anchor="2016-03",
        rounds=1,
    )
    run("features", orders=orders, output=features)
    run("backtest", features=features, labels=labels, model=model, output=report)

    assert [str(saved_model.month) for saved_model in load_models(spark, model)] == [
        "2016-02",
        "2016-03",
    ]
    assert read_report(spark, report, "backtest").where("log_loss > 0").count() == 2


def test_streaming_scores_match_monthly_batch_scores(spark, awkward_folder, tmp_path):
    feed, stream_output, batch_output = (
        str(tmp_path / name) for name in ("feed", "live", "monthly")
    )
    read_table(spark, awkward_folder, "order_feed").write.parquet(feed)
    orders = table_path(awkward_folder, "food_orders")
    inputs = {
        "orders": orders,
        "feed": feed,
        "model": awkward_folder,
        "anchor": "2017-04",
    }
    run("stream-scores", **inputs, output=stream_output)
    run("rescore", **inputs, output=batch_output)

    streamed_df = jobs.scores(spark, stream_output)
    assert_same_rows(
        streamed_df, run_sql(awkward_folder, streams_sql.STREAM_CUSTOMER_SCORES)
    )
    rescored_df = (
        prediction_table(spark, batch_output)
        .read()
        .join(streamed_df, "customer_id", "left_semi")
    )
    assert_same_rows(
        rescored_df.select(PREDICTIONS.names), streamed_df.select(PREDICTIONS.names)
    )


def test_missing_option_raises_usage_error():
    with pytest.raises(SystemExit):
        run("predict", orders="orders.csv")
