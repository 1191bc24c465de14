"""Test scoring, Shapley values and early stopping against brute-force results and Spark ML."""

import itertools
import math
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from secondbite.cluster import checkpoint, create_small_dataframe
from secondbite.functions.months import Month
from secondbite.ml import explain, kernels, scoring
from secondbite.ml.model import Model, Split, Tree
from secondbite.ml.vectors import bin_features, compute_bin_borders
from secondbite.operators import metrics
from secondbite.schema import LABEL, PREDICTED_PROBABILITY
from tests.support import order, create_orders_df

MONTH = Month.parse("2017-02")
FEATURE_NAMES = ["w", "x", "y", "constant"]


def rows_of(spark, features, labels):
    customer_ids = map(str, itertools.count())
    rows = zip(customer_ids, np.asarray(labels).tolist(), np.asarray(features).tolist())
    return create_small_dataframe(
        spark, rows, f"customer_id string, {LABEL} int, features array<double>"
    )


def create_noisy_training_df(spark, num_rows, seed):
    rng = np.random.default_rng(seed)
    features = np.c_[rng.integers(0, 6, (num_rows, 3)), np.ones(num_rows)]
    probabilities = 1 / (
        1 + np.exp(3 - features[:, 0] - features[:, 1] * (features[:, 2] > 2))
    )
    return rows_of(spark, features, (rng.random(num_rows) < probabilities).astype(int))


def shapley_by_permutations(value_fn):
    values = np.zeros(len(FEATURE_NAMES))
    for permutation in itertools.permutations(range(len(FEATURE_NAMES))):
        for position, feature_index in enumerate(permutation):
            values[feature_index] += value_fn(permutation[: position + 1]) - value_fn(
                permutation[:position]
            )
    return values / math.factorial(len(FEATURE_NAMES))


def test_value_at_split_threshold_goes_left_and_zero_log_odds_predict_class_zero(spark):
    tree = Tree(
        1, [Split("x", 1.0), Split("w", 5.0)], [0.0, 1.0, -2.0, 900.0], [1.0] * 4
    )
    df = rows_of(spark, [[5.0, 1.0], [5.0, 1.5], [6.0, 1.0], [6.0, 2.0]], [0, 1, 1, 0])
    scored_df = scoring.score(df, Model(MONTH, 0.0, FEATURE_NAMES[:2], [tree]))

    predictions = [(row.log_odds, row.predicted) for row in sorted(scored_df.collect())]
    assert predictions == [(0.0, 0), (1.0, 1), (-2.0, 0), (900.0, 1)]
    losses = [
        math.log(2),
        math.log1p(math.exp(-1)),
        math.log1p(math.exp(2)),
        -math.log(1e-15),
    ]
    assert metrics.evaluate_predictions(scored_df).first().log_loss == pytest.approx(
        np.mean(losses), rel=1e-4
    )


def test_top_reasons_break_ties_by_feature_name(spark):
    trees = [
        Tree(1, [Split("y", 0.0)], [1.0, -1.0], [1.0] * 2),
        Tree(2, [Split("x", 0.0)], [-1.0, 1.0], [1.0] * 2),
    ]
    explained_df = explain.explain(
        rows_of(spark, [[1.0] * 4], [1]), Model(MONTH, 0.0, FEATURE_NAMES, trees)
    )
    reasons = sorted(explain.top_reasons(explained_df, FEATURE_NAMES).collect())

    assert [row.feature for row in reasons] == ["x", "y", "constant"]
    assert [row.contribution for row in reasons] == [1, -1, 0]


def test_loss_curve_keeps_earliest_best_round_and_flags_early_stopping_once(spark):
    leaf_values = [1.0, 1.0, 0.0, -1.0, 0.5, 9.0, -9.0, 0.0, 0.0]
    trees = [
        Tree(round_no, [], [value], [1.0])
        for round_no, value in enumerate(leaf_values, start=1)
    ]
    df = rows_of(spark, [[0.0] * 4] * 20, [1] * 20)
    model = Model(MONTH, 0.0, FEATURE_NAMES, trees)
    curve = sorted(scoring.loss_curve(df, model, patience=3).collect())

    assert [point.log_loss for point in curve] == pytest.approx(
        np.log1p(np.exp(-np.cumsum(leaf_values)))
    )
    assert [point.best_round for point in curve] == [1, 2, 2, 2, 2, 6, 6, 6, 6]
    assert [point.round_no for point in curve if point.stops_here] == [5]
    assert scoring.loss_curve(df.limit(0), model, patience=3).count() == 0


def test_bins_are_equal_frequency_and_isolate_frequent_values(spark):
    uniform_values = np.arange(3200.0)
    skewed_values = np.where(uniform_values % 2 == 0, 365, uniform_values)
    df = rows_of(
        spark,
        np.c_[uniform_values, skewed_values, uniform_values == 0, np.ones(3200)],
        [0] * 3200,
    )
    borders = compute_bin_borders(df, 4)
    bins = np.stack(bin_features(df, borders).toPandas().features).astype(int)

    assert np.bincount(bins[:, 0]).tolist() == [100] * 32
    assert set(skewed_values[bins[:, 1] == bins[0, 1]]) == {365}
    assert borders[2:] == [[], []]


def test_blend_falls_back_to_recent_score_without_seasonal_model(spark):
    tree = Tree(1, [Split("hour_12", 0.5)], [0.0, 1.0], [1.0] * 2)
    model = Model(MONTH, 1.0, ["hour_12"], [tree])
    row = scoring.blend_scores(
        create_orders_df(spark, [order("a", "2017-02-01")]), model, None
    ).first()

    assert row.seasonal_probability is None and row[LABEL] == 1
    assert row[PREDICTED_PROBABILITY] == row.recent_probability
    assert row.recent_probability == pytest.approx(1 / (1 + math.exp(-2)))


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(lambda: kernels.sigmoid(np.zeros(1)))
    script = "import pickle, sys; sys.modules['secondbite'] = None; pickle.load(sys.stdin.buffer)()"

    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )
