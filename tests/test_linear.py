"""Test that the linear baseline converges in a few passes over the data."""

import numpy as np

from secondbite.ml.linear import fit_linear
from secondbite.operators.matrix import FeatureMatrix
from tests.support import with_scan_counter
from tests.test_models import MONTH, FEATURE_NAMES, rows_of


def test_converges_in_few_passes_with_nearly_collinear_features(spark):
    rng = np.random.default_rng(7)
    features = rng.lognormal(size=(2000, 1)) + 0.05 * rng.normal(size=(2000, 3))
    labels = (rng.random(2000) < 1 / (1 + np.exp(2 - features[:, 0]))).astype(int)
    tracked_df, get_scan_count = with_scan_counter(
        rows_of(spark, np.c_[features, np.ones(2000)], labels)
    )
    terms = fit_linear(FeatureMatrix(tracked_df, FEATURE_NAMES, MONTH)).collect()
    *weights, constant_weight, intercept = [term.weight for term in terms]

    design_matrix = (features - features.mean(axis=0)) / features.std(axis=0)
    residuals = 1 / (1 + np.exp(-design_matrix @ weights - intercept)) - labels
    np.testing.assert_allclose(
        [*(residuals @ design_matrix + weights), residuals.sum()], 0, atol=1e-5
    )
    assert constant_weight == 0 and get_scan_count() <= 10
