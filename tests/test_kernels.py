"""Test that scoring and explanation kernels evaluate each distinct split once across all trees."""

import numpy as np

from secondbite.ml import kernels
from secondbite.ml.kernels import TreeArrays

TREE = TreeArrays(1, np.array([1, 0]), np.array([0.5, 2.0]), np.arange(4.0), np.ones(4))


def make_read_tracking_columns():
    compared_thresholds = []

    class ComparisonTrackingArray(np.ndarray):
        def __gt__(self, threshold):
            compared_thresholds.append(threshold)
            return np.asarray(self) > threshold

    return (
        np.array([[2.0, 2.0, 3.0, 3.0], [np.nan, 1.0, 0.0, 1.0]]).view(
            ComparisonTrackingArray
        ),
        compared_thresholds,
    )


def test_scoring_evaluates_each_split_once():
    columns, compared_thresholds = make_read_tracking_columns()

    assert kernels.log_odds(columns, 1.0, [TREE] * 10).tolist() == [1, 11, 21, 31]
    assert sorted(compared_thresholds) == [0.5, 2.0]


def test_scoring_supports_more_than_256_leaves():
    deep_tree = TreeArrays(
        1, np.zeros(10, int), np.arange(10.0), np.arange(1024.0), np.ones(1024)
    )

    assert kernels.log_odds(
        np.array([[0.0, 8.5, 10.0]]), 0.0, [deep_tree]
    ).tolist() == [0, 511, 1023]


def test_feature_contributions_evaluate_each_split_once():
    columns, compared_thresholds = make_read_tracking_columns()
    contributions = kernels.compute_feature_contributions(
        columns, [TREE] * 10, [{1: np.arange(4.0)}] * 10
    )

    assert contributions.tolist() == [[0, 0, 0, 0], [0, 10, 20, 30]]
    assert sorted(compared_thresholds) == [0.5, 2.0]
