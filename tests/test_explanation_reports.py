"""Tests for the computational cost of feature contribution reports."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, udf

from secondbite.ml import explain
from secondbite.ml.model import Model, Split, Tree
from tests.test_models import MONTH, FEATURE_NAMES, rows_of

TREE = Tree(
    1, [Split("w", 0.2), Split("y", 0.5)], [-1.0, 0.3, 0.1, 2.0], [4.0, 1.0, 2.0, 3.0]
)
MODEL = Model(MONTH, 0.0, FEATURE_NAMES, [TREE])


def test_distinct_values_are_rounded_once_and_near_equal_values_share_bin(
    spark, monkeypatch
):
    features = np.zeros((600, 4))
    features[:, 0] = np.repeat([0.3, 0.1 + 0.2, 0.7], 200)
    contributions_df = explain.explain(rows_of(spark, features, [0] * 600), MODEL)
    round_calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def round_spy(value, decimals):
        round_calls.add(1)
        return round(value, decimals)

    monkeypatch.setattr(
        F, "round", lambda value, decimals: round_spy(value, lit(decimals))
    )
    bins = (
        explain.bin_contributions_by_value(contributions_df, FEATURE_NAMES)
        .filter("feature = 'w'")
        .collect()
    )

    assert {row.value_bin: row.n_customers for row in bins} == {1: 400, 4: 200}
    assert 0 < round_calls.value < 100
