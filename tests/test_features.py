"""Tests for feature table values, invariants and physical plans."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from secondbite.functions.months import Month, subtract_months
from secondbite.operators import vocabulary, windows
from secondbite.operators.customer_orders import (
    category_shares,
    channel_shares,
    with_derived_rank,
)
from secondbite.operators.feature_stats import feature_ranges, min_max_scale
from secondbite.operators.features import (
    FEATURE_BLOCKS,
    customer_features,
    feature_snapshots,
)
from secondbite.operators.labels import forward_labels, label_coverage, matured_anchors
from secondbite.operators.matrix import (
    FeatureMatrix,
    build_aligned_features,
    feature_names,
    build_labelled_matrix,
    build_rolling_matrix,
)
from secondbite.operators.skew import HOT_KEY_ROWS_SETTING
from secondbite.queries import features as queries
from secondbite.schema import LABEL, ORDER_COLUMNS
from secondbite.sources.tables import food_orders
from tests.support import (
    assert_same_rows,
    collect_by_key,
    with_scan_counter,
    create_labels_df,
    order,
    create_orders_df,
    get_physical_plan,
)

ORDERS = [
    ("a", "2016-02-29", 9, 1, 0, 0.0, 0.0, 99.0, 13, 1, "3", "7", "5"),
    ("a", "2016-03-28", 12, 2, 0, 0.0, 1.0, 10.0, 11, 1, "1", "7", "5"),
    ("a", "2017-01-07", 19, 3, 0, 2.0, 0.0, 20.0, 11, 1, "1", "7", "5"),
    ("a", "2017-02-08", 19, None, 1, 0.0, 1.0, 30.0, 12, 1, "2", "8", "5"),
    ("a", "2017-02-28", 19, 4, 0, 0.0, 2.0, 60.0, 11, 1, "1", "8", "6"),
    ("b", "2016-12-15", 0, None, 1, 0.0, 0.5, 8.0, 12, 2, "2", "7", "6"),
    ("c", "2016-03-27", 23, 1, 0, 1.0, 0.0, 15.0, 13, 2, "1", "7", "5"),
    ("d", "2016-08-14", 12, 1, 0, 0.0, 0.0, 5.0, 11, 3, "1", "7", "5"),
    ("d", "2016-08-14", 13, 2, 0, 0.0, 0.0, 7.0, 12, 3, "2", "7", "5"),
]
LABELS = [("a", 1), ("b", 0), ("c", 0), ("e", 1)]

# Expected values for customers a, b, c and d. Unlisted features are 0.
EXPECTED = {
    "numOfOrders_M-1": (1, 0, 0, 0),
    "numOfOrders_M-2": (1, 0, 0, 0),
    "numOfOrders_M-7": (0, 0, 0, 2),
    "numOfOrders_M-12": (1, 0, 1, 0),
    "last_order_in_days_failed": (21, 76, 365, 365),
    "last_order_in_days_succeeded": (1, 365, 339, 199),
    "voucher_amount_sum": (2, 0, 1, 0),
    "voucher_amount_median": (0, 0, 1, 0),
    "delivery_fee_sum": (4, 0.5, 0, 0),
    "delivery_fee_median": (1, 0.5, 0, 0),
    "amount_paid_sum": (120, 8, 15, 12),
    "amount_paid_median": (25, 8, 15, 6),
    "customer_order_rank": (4, 0, 1, 2),
    "is_failed_sum": (1, 1, 0, 0),
    "is_succeeded_sum": (3, 0, 1, 2),
    "hour_0": (0, 1, 0, 0),
    "hour_12": (0.25, 0, 0, 0.5),
    "hour_13": (0, 0, 0, 0.5),
    "hour_19": (0.75, 0, 0, 0),
    "hour_23": (0, 0, 1, 0),
    "weekdays_Monday": (0.25, 0, 0, 0),
    "weekdays_Tuesday": (0.25, 0, 0, 0),
    "weekdays_Wednesday": (0.25, 0, 0, 0),
    "weekdays_Thursday": (0, 1, 0, 0),
    "weekdays_Saturday": (0.25, 0, 0, 0),
    "weekdays_Sunday": (0, 0, 1, 1),
    "payment_1": (0.75, 0, 1, 0.5),
    "payment_2": (0.25, 1, 0, 0.5),
    "platform_7": (0.5, 1, 1, 1),
    "platform_8": (0.5, 0, 0, 0),
    "transmission_5": (0.75, 0, 1, 1),
    "transmission_6": (0.25, 1, 0, 0),
    "top_restaurant_perc": (0.75, 1, 1, 0.5),
}


@pytest.fixture
def orders(spark):
    rows = [order(*row[:2], **dict(zip(ORDER_COLUMNS[2:], row[2:]))) for row in ORDERS]
    return create_orders_df(spark, rows)


@pytest.mark.parametrize("hot_key_rows", [1, 1000])
def test_features_match_expected_with_and_without_hot_keys(
    orders, configure, hot_key_rows
):
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    names = feature_names(vocabulary.get_latest_date_and_vocabulary(orders)[1])
    rows = collect_by_key(build_aligned_features(orders, names))

    assert len(names) == 62 and "payment_3" in names
    for index, customer in enumerate("abcd"):
        expected = {name: EXPECTED.get(name, [0] * 4)[index] for name in names}
        assert dict(zip(names, rows[customer].features)) == expected


def test_feature_table_preserves_nulls(spark):
    null_fields = dict.fromkeys(
        ["order_hour", "customer_order_rank", "amount_paid", "restaurant_id"]
    )
    row = customer_features(
        create_orders_df(spark, [order("a", "2017-02-01", **null_fields)])
    ).first()

    assert (
        row.customer_order_rank,
        row.amount_paid_median,
        row.top_restaurant_perc,
    ) == (None,) * 3
    assert row.amount_paid_sum == 0 and not any(
        row[name] for name in FEATURE_BLOCKS["hour"]
    )


def test_recency_is_imputed_but_not_capped(spark):
    orders = create_orders_df(spark, [order("a", "2015-03-01")])
    row = customer_features(orders, Month.parse("2016-02"), blocks=["recency"]).first()

    assert (row.last_order_in_days_failed, row.last_order_in_days_succeeded) == (
        365,
        366,
    )


def test_alignment_keeps_unlisted_codes_in_denominator_and_zero_fills_missing_features(
    orders,
):
    rows = collect_by_key(
        build_aligned_features(
            orders, ["payment_9", "payment_2", "shoe_size", "hour_19"]
        )
    )

    assert rows["a"].features == [0, 0.25, 0, 0.75]


def test_channel_without_codes_has_empty_shares(spark):
    row = customer_features(
        create_orders_df(spark, [order("a", "2017-02-01", payment_id=None)])
    ).first()

    assert (row.payment_shares, row.platform_shares) == ([], [1.0])


def test_oversized_vocabulary_raises_instead_of_truncating(spark, configure):
    orders = create_orders_df(
        spark, [order("a", "2017-02-01", payment_id=str(n)) for n in range(2000)]
    )

    with pytest.raises(ValueError, match=vocabulary.MAX_CODES_SETTING):
        customer_features(orders)
    configure(vocabulary.MAX_CODES_SETTING, 3000)
    assert (
        len(vocabulary.get_latest_date_and_vocabulary(orders)[1].codes["payment"])
        == 2000
    )


def test_long_format_shares_support_high_cardinality(spark):
    rows = [
        order("ab"[code % 5 == 0], "2017-02-01", payment_id=str(code))
        for code in range(5000)
    ]
    shares = channel_shares(create_orders_df(spark, rows)).filter("family = 'payment'")

    assert sorted(shares.groupBy("customer_id", "order_share").count().collect()) == [
        ("a", 0, 1000),
        ("a", 1 / 4000, 4000),
        ("b", 0, 4000),
        ("b", 1 / 1000, 1000),
    ]


@pytest.mark.parametrize("hot_key_rows", [1, 3])
def test_default_and_hot_key_plans_keep_null_customer_ids(
    spark, orders, configure, hot_key_rows
):
    null_key_rows = [
        order(None, f"2017-01-0{day}", amount_paid=float(day)) for day in (1, 2)
    ]
    orders = orders.union(create_orders_df(spark, null_key_rows))
    transforms = [
        customer_features,
        with_derived_rank,
        lambda df: category_shares(df, "restaurant_id"),
    ]
    expected_tables = [transform(orders).toArrow() for transform in transforms]
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)

    for transform, expected in zip(transforms, expected_tables):
        assert expected["customer_id"].null_count > 0
        assert_same_rows(transform(orders), expected)


def test_window_can_end_on_max_date(spark):
    orders = create_orders_df(spark, [order("a", "9999-12-31")])

    assert customer_features(orders).first().last_order_in_days_succeeded == 1
    assert windows.enrich_orders(orders).first().age_in_days == 1


def test_trailing_window_has_day_granularity_unlike_month_window(orders):
    assert windows.month_window(orders).count() == 8
    assert windows.trailing_window(orders).agg(F.min("order_date")).first()[0] == date(
        2016, 3, 28
    )
    assert subtract_months(date(2017, 1, 31), 11) == date(2016, 2, 29)


def test_training_matrix_only_includes_customers_with_features_and_label(spark, orders):
    labels = create_labels_df(spark, LABELS * 2)

    assert set(collect_by_key(build_labelled_matrix(orders, labels).rows)) == {
        "a",
        "b",
        "c",
    }
    assert label_coverage(orders, labels).first().perc_labeled == 60


def test_forward_labels_cover_active_customers_of_matured_anchors(orders):
    anchors = [Month.parse("2016-08"), Month.parse("2016-09")]
    labels = collect_by_key(forward_labels(orders, anchors))

    assert {customer: row[LABEL] for customer, row in labels.items()} == {
        "a": 1,
        "c": 0,
        "d": 0,
    }
    assert matured_anchors(anchors, date(2017, 2, 27)) == []
    assert forward_labels(orders, anchors[1:]).count() == 0


def test_rolling_matrix_accepts_fixed_labels(spark, orders):
    anchors = [Month.parse("2016-08")]
    fixed_labels = create_labels_df(spark, [("a", 0), ("b", 1), ("c", 1)])
    matrix_df = build_rolling_matrix(orders, anchors, fixed_labels).rows

    assert sorted(matrix_df.select("customer_id", LABEL).collect()) == [
        ("a", 0),
        ("c", 1),
    ]


def test_snapshots_do_not_leak_future_orders(spark, folder):
    orders = food_orders(spark, folder)
    anchor = Month.parse("2016-05")
    _, vocab = vocabulary.get_latest_date_and_vocabulary(orders)
    snapshots = feature_snapshots(orders, [anchor - 1, anchor, anchor + 5], vocab)
    orders_as_of_anchor = orders.filter(
        col("order_date") <= windows.day_literal(anchor.last_day)
    )

    assert_same_rows(
        snapshots.filter(col("anchor_month") == str(anchor)).drop("anchor_month"),
        customer_features(orders_as_of_anchor, vocabulary=vocab),
    )
    assert feature_snapshots(orders, [], vocab).count() == 0


def test_training_matrix_stores_feature_names_in_metadata(spark, folder):
    matrix = queries.labelled_training_matrix(spark, folder)
    names = matrix.schema["features"].metadata["names"]

    assert len(names) == len(matrix.first().features)
    assert (names[0], names[-1]) == ("numOfOrders_M-1", "top_restaurant_perc")


def test_new_customers_are_scaled_by_fitted_ranges_without_clipping(spark, orders):
    names = ["amount_paid_sum", "hour_5"]
    month = Month.parse("2017-02")
    ranges = feature_ranges(
        FeatureMatrix(build_aligned_features(orders, names), names, month)
    )
    new_orders = create_orders_df(
        spark, [order("z", "2017-03-01", order_hour=5, amount_paid=232.0)]
    )
    batch = FeatureMatrix(
        build_aligned_features(new_orders, names[::-1]), names[::-1], month + 1
    )

    assert min_max_scale(batch, ranges).first().scaled == [0, (232 - 8) / (120 - 8)]


@pytest.mark.parametrize(
    "query", [queries.customer_features, queries.rolling_feature_snapshots]
)
def test_feature_plan_has_one_pruned_scan_one_shuffle_and_no_python_udfs(
    spark, folder, configure, query
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    plan = get_physical_plan(query(spark, folder))

    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date", plan)
    assert "city_id" not in plan and "Python" not in plan and "Join" not in plan


@pytest.mark.parametrize("hot_key_rows, scans", [(1000, 3), (3, 4)])
def test_hot_keys_require_one_extra_scan(orders, configure, hot_key_rows, scans):
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    tracked_df, get_scan_count = with_scan_counter(orders)
    customer_features(tracked_df).collect()

    assert get_scan_count() == scans
