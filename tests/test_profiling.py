"""Tests for degenerate column profiles, sketch error bounds and the exploration report."""

import math

import pandas as pd
import pytest

from secondbite.operators import profiling, sketches
from secondbite.plans.exploration import write_exploration_report
from secondbite.queries import profiles as queries
from secondbite.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from secondbite.sources.tables import food_orders, return_labels, table_path
from secondbite.sources.versions import read_report
from tests.support import collect_by_key, order, create_orders_df


@pytest.fixture(params=["larger_folder", "awkward_folder"])
def history(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, pd.read_parquet(
        table_path(data_dir, "food_orders"), dtype_backend="pyarrow"
    )


@pytest.fixture
def degenerate(spark):
    """Return orders with a constant hour and fee, and an all-null rank and city."""
    constant_fields = {
        "delivery_fee": 0.49,
        "customer_order_rank": None,
        "city_id": None,
    }
    rows = [
        order(
            "a", "2017-01-01", amount_paid=float(n), is_failed=n % 2, **constant_fields
        )
        for n in range(49)
    ]
    return create_orders_df(spark, rows)


def test_profiles_include_all_null_columns(degenerate):
    for profile_fn in (profiling.describe_numeric, sketches.numeric_quartiles):
        row = collect_by_key(profile_fn(degenerate), "column_name")[
            "customer_order_rank"
        ]
        assert row.n_values == 0 and set(row[2:]) == {None}
    for profile_fn in (profiling.describe_categorical, sketches.categorical_profile):
        assert collect_by_key(profile_fn(degenerate), "column_name")["city_id"][1:] == (
            0,
            0,
            None,
            None,
        )


def test_constant_column_fills_middle_bin_and_null_column_has_no_bins(degenerate):
    bins = collect_by_key(
        profiling.histograms(degenerate, profiling.ORDER_HISTOGRAM_BINS), "bin_no"
    )

    assert (bins[1].lower_edge, bins[10].upper_edge) == (11.5, 12.5)
    assert [bins[bin_no].n_orders for bin_no in range(1, 11)] == [0] * 5 + [49] + [
        0
    ] * 4


def test_constant_columns_have_null_correlation_and_regression_fit(degenerate):
    pairs = profiling.pairwise_correlation(degenerate).collect()
    linear_fit = profiling.price_volume_fit(
        profiling.restaurant_profile(degenerate)
    ).first()

    assert len(pairs) == 15
    non_null_pairs = [row[:2] for row in pairs if row.correlation is not None]
    assert non_null_pairs == [("is_failed", "amount_paid")]
    assert tuple(linear_fit) == (1, None, None)


def test_approx_quartiles_are_within_rank_error_bound(spark, history):
    data_dir, orders = history
    actual = collect_by_key(
        queries.approx_numeric_quartiles(spark, data_dir), "column_name"
    )

    assert set(actual) == set(NUMERIC_COLUMNS)
    for name, row in actual.items():
        values = orders[name].dropna()
        assert row.n_values == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for column, q in profiling.QUARTILES.items():
            assert (values < row[column]).sum() <= (q + 0.001) * len(values) + 1
            assert (values <= row[column]).sum() >= (q - 0.001) * len(values) - 1


def test_approx_distinct_counts_and_top_values_are_within_tolerance(spark, history):
    data_dir, orders = history
    actual = collect_by_key(
        queries.approx_categorical_profile(spark, data_dir), "column_name"
    )

    assert set(actual) == set(CATEGORICAL_COLUMNS)
    for name, row in actual.items():
        counts = orders[name].dropna().astype(str).value_counts()
        assert row.n_values == counts.sum()
        assert row.approx_distinct == pytest.approx(len(counts), rel=0.05, abs=2)
        assert counts[row.top_value] == pytest.approx(
            counts.max(), abs=0.001 * row.n_values
        )
        assert row.top_count == pytest.approx(
            counts[row.top_value], abs=0.001 * row.n_values
        )


def test_finds_top_value_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr("if(id % 50 = 0, 'みぞ', string(id)) AS value")
    row = sketches.categorical_profile(df, ["value"]).first()

    assert row.top_value == "みぞ" and row.top_count == pytest.approx(6000, abs=300)
    assert row.approx_distinct == pytest.approx(294_001, rel=0.05)


def test_approx_restaurant_medians_are_within_rank_error_bound(spark, history):
    data_dir, orders = history
    actual = collect_by_key(
        queries.approx_restaurant_medians(spark, data_dir), "restaurant_id"
    )

    assert set(actual) == set(orders.restaurant_id.dropna())
    for restaurant_id, amounts in orders.groupby("restaurant_id").amount_paid:
        _, count, median = actual[restaurant_id]
        assert count == amounts.count() and (median is None) == (count == 0)
        if count:
            assert max((amounts < median).sum(), (amounts > median).sum()) <= math.ceil(
                0.51 * count
            )


def test_approx_active_customer_counts_are_within_tolerance(spark, history):
    data_dir, orders = history
    actual = collect_by_key(
        queries.approx_rolling_active_customers(spark, data_dir), "year_month"
    )
    orders["month"] = pd.to_datetime(orders.order_date.astype(str)).dt.to_period("M")
    valid_orders = orders[orders.month >= "2015-03"]

    assert set(actual) == set(valid_orders.month.astype(str))
    for month, month_orders in valid_orders.groupby("month"):
        window_orders = valid_orders[valid_orders.month.between(month - 11, month)]
        exact_counts = (
            month_orders.customer_id.nunique(),
            window_orders.customer_id.nunique(),
        )
        assert actual[str(month)].n_orders == len(month_orders)
        assert actual[str(month)][2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_exploration_report_contains_all_tables(spark, awkward_folder, tmp_path):
    write_exploration_report(
        food_orders(spark, awkward_folder),
        return_labels(spark, awkward_folder),
        str(tmp_path),
    )
    expected_counts = {
        "summary": 1,
        "column_types": 13,
        "numeric_profile": 6,
        "categorical_profile": 7,
        "histograms": 60,
        "restaurant_profile": queries.restaurant_profile(spark, awkward_folder).count(),
        "price_volume_fit": 1,
        "daily_trend": queries.daily_order_trend(spark, awkward_folder).count(),
        "label_coverage": 1,
        "class_balance": 2,
    }

    assert {
        name: read_report(spark, str(tmp_path), name).count()
        for name in expected_counts
    } == expected_counts
