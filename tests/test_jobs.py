"""Tests for batch job outputs, reports and handling of degenerate training data."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from secondbite.ml.linear import fit_linear
from secondbite.ml.scoring import score
from secondbite.operators.matrix import build_labelled_matrix
from secondbite.plans import acceptance, predict
from secondbite.plans.acceptance import check_acceptance
from secondbite.schema import LABEL, ORDER_COLUMNS
from secondbite.sources.model_store import load_latest_model
from secondbite.sources.tables import food_orders, read_table, return_labels
from secondbite.sources.versions import read_report
from tests.support import collect_by_key, create_csv_lines_df, order


def test_prediction_rerun_replaces_previous_output(spark, awkward_folder, tmp_path):
    output_dir = str(tmp_path / "result")
    for customer in ("first", "second"):
        input_path = tmp_path / f"{customer}.csv"
        order_line = ",".join(map(str, order(customer, "2017-01-05").values()))
        input_path.write_text(
            "\n".join([",".join(ORDER_COLUMNS), order_line, f"{customer},cut short"])
        )
        predict.predict(spark, str(input_path), awkward_folder, output_dir)

    assert set(collect_by_key(predict.read_predictions(spark, output_dir))) == {
        "second"
    }
    rejected_rows = predict.read_rejected_lines(spark, output_dir).collect()
    assert [row[1:] for row in rejected_rows] == [(3, "second,cut short", "bad_shape")]


def test_order_on_max_date_is_scored(spark, awkward_folder, tmp_path):
    order_line = ",".join(map(str, order("a", "9999-12-31").values()))
    (tmp_path / "orders.csv").write_text(f"{','.join(ORDER_COLUMNS)}\n{order_line}")
    predict.predict(
        spark, str(tmp_path / "orders.csv"), awkward_folder, str(tmp_path / "result")
    )

    assert set(
        collect_by_key(predict.read_predictions(spark, str(tmp_path / "result")))
    ) == {"a"}


def test_trial_model_with_non_finite_scores_fails_acceptance(
    spark, folder, monkeypatch
):
    model = load_latest_model(spark, folder)
    monkeypatch.setattr(
        acceptance, "fit_boosted", lambda *_: replace(model, bias=float("nan"))
    )
    line_dfs = [
        read_table(spark, folder, f"{kind}_csv_lines") for kind in ("order", "label")
    ]
    checks = check_acceptance(*line_dfs, model).checks()

    assert checks["features_align"] and not checks["training_works"]


def test_failed_acceptance_checks_are_reported_without_raising(
    spark, awkward_folder, tmp_path
):
    model = load_latest_model(spark, awkward_folder)
    header_only_labels = create_csv_lines_df(
        spark, {"labels.csv": [f"customer_id,{LABEL}"]}
    )
    order_lines = read_table(spark, awkward_folder, "order_csv_lines")
    result = check_acceptance(order_lines, header_only_labels, model, str(tmp_path))

    assert result.summary.first()[3:] == (0, None, None, False)
    assert "not a feature" in model.features and not result.features_align
    assert not result.training_works
    reported_checks = dict(read_report(spark, str(tmp_path), "checks").collect())
    assert reported_checks == {
        "features_align": False,
        "training_works": False,
        "quality_suffices": False,
    }


def test_single_class_linear_model_has_null_weights(spark, awkward_folder):
    positive_labels = return_labels(spark, awkward_folder).filter(col(LABEL) == 1)
    matrix = build_labelled_matrix(food_orders(spark, awkward_folder), positive_labels)
    terms = fit_linear(matrix.checkpointed())

    assert {row.weight for row in terms.collect()} == {None}
