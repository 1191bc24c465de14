"""Samples, splits and folds have exact sizes, preserve class proportions and are reproducible."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from secondbite.cluster import checkpoint
from secondbite.operators import splits
from secondbite.queries import labels as queries
from secondbite.queries.features_sql import LABELLED_TRAINING_MATRIX
from secondbite.schema import LABEL
from tests.support import assert_same_rows, create_labels_df, get_physical_plan, run_sql

CLASS_SIZES = [(0, 0), (1, 0), (1, 1), (3, 7), (0, 30), (25, 25), (203, 98)]


def create_customer_labels_df(spark, num_churned, num_returning):
    return create_labels_df(
        spark,
        [(f"c{n}", int(n >= num_churned)) for n in range(num_churned + num_returning)],
    )


@pytest.mark.parametrize("sizes", CLASS_SIZES)
def test_split_sizes_are_rounded_up_and_stratified_by_largest_remainder(spark, sizes):
    rows = splits.train_validation_test_split(
        create_customer_labels_df(spark, *sizes)
    ).collect()
    counts = Counter((row.subset, row[LABEL]) for row in rows)

    remaining = list(sizes)
    for subset, divisor in (("test", 5), ("validation", 10)):
        total, subset_counts = sum(remaining), [
            counts[subset, label] for label in (0, 1)
        ]
        assert sum(subset_counts) == math.ceil(total / divisor)
        assert (
            abs(subset_counts[0] * total - remaining[0] * sum(subset_counts)) * 2
            <= total
        )
        remaining = [
            available - assigned
            for available, assigned in zip(remaining, subset_counts)
        ]
    assert [counts["train", label] for label in (0, 1)] == remaining


@pytest.mark.parametrize("sizes", CLASS_SIZES)
def test_folds_are_balanced_overall_and_within_each_class(spark, sizes):
    rows = splits.stratified_folds(create_customer_labels_df(spark, *sizes)).collect()

    assert len(rows) == sum(sizes)
    for classes in ({0}, {1}, {0, 1}):
        counts = Counter(row.fold for row in rows if row[LABEL] in classes)
        assert set(counts) <= set(range(5))
        assert np.ptp([counts[fold] for fold in range(5)]) <= 1


@pytest.mark.parametrize(
    ("size", "sampled"), [(0, 0), (10, 0), (30, 2), (50, 2), (51, 3)]
)
def test_sample_size_is_rounded_half_to_even(spark, size, sampled):
    rows = splits.sample_customers(
        create_customer_labels_df(spark, size, 0), Fraction(1, 20)
    ).collect()

    assert sorted(row.shuffle_position for row in rows) == list(range(1, size + 1))
    assert {row.shuffle_position for row in rows if row.in_sample} == set(
        range(1, sampled + 1)
    )


def test_split_depends_on_seed_but_not_on_partitioning(spark, configure):
    labels_df = create_customer_labels_df(spark, 203, 98)
    baseline = splits.train_validation_test_split(labels_df).toArrow()
    configure("spark.sql.shuffle.partitions", 3)

    assert_same_rows(
        splits.train_validation_test_split(labels_df.repartition(5)), baseline
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            splits.train_validation_test_split(labels_df, seed=13), baseline
        )


def test_split_plan_has_no_shuffle_or_join(spark):
    labels_df = checkpoint(create_customer_labels_df(spark, 203, 98).repartition(4))
    plan = get_physical_plan(splits.train_validation_test_split(labels_df))

    assert "Exchange" not in plan and "Join" not in plan


def test_shuffle_position_is_uncorrelated_with_ids_and_labels(spark, larger_folder):
    sample_pdf = (
        queries.sample_customers(spark, larger_folder).orderBy("customer_id").toPandas()
    )
    tolerance = 4 / math.sqrt(len(sample_pdf))

    assert sorted(sample_pdf.shuffle_position) == list(range(1, len(sample_pdf) + 1))
    assert (
        abs(np.corrcoef(sample_pdf.shuffle_position, sample_pdf.index)[0, 1])
        < tolerance
    )
    assert (
        abs(np.corrcoef(sample_pdf.shuffle_position, sample_pdf[LABEL])[0, 1])
        < tolerance
    )


@pytest.mark.parametrize(
    "draw",
    [
        queries.sample_customers,
        queries.train_validation_test_split,
        queries.stratified_folds,
    ],
)
def test_sampling_queries_cover_all_labelled_customers_in_window(
    spark, awkward_folder, draw
):
    expected = run_sql(awkward_folder, LABELLED_TRAINING_MATRIX).drop_columns(
        "features"
    )

    assert_same_rows(draw(spark, awkward_folder).select("customer_id", LABEL), expected)


def test_balanced_weights_offset_class_imbalance(spark):
    labels_df = create_customer_labels_df(spark, 12, 3)
    weights_df = labels_df.select(LABEL, splits.balanced_weight(labels_df)).distinct()

    assert dict(weights_df.collect()) == {0: 1.0, 1: 4.0}
