"""Test queries against hand-computed results for twelve synthetic orders and a two-tree model."""

import math

import pytest

from secondbite.queries import explanations, features, labels, profiles, scores
from secondbite.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import collect_by_key, order, write_parquet

FAILED_ORDER_FIELDS = {"is_failed": 1, "customer_order_rank": None}

# The feature window runs from March 2016 to February 2017.
ORDERS = [
    order("a", "2016-02-29", amount_paid=99.0),
    order("a", "2016-03-01", customer_order_rank=2),
    order("a", "2017-01-07", customer_order_rank=4),
    order("a", "2017-02-08", **FAILED_ORDER_FIELDS, restaurant_id=2, payment_id="2"),
    order("a", "2017-02-28", customer_order_rank=3, order_hour=19, amount_paid=30.0),
    order("b", "2016-12-15", is_failed=1, restaurant_id=None, amount_paid=-4.0),
    order("c", "2016-12-21", restaurant_id=2),
    order("c", "2016-12-21", restaurant_id=2),
    order("d", "2017-02-14", customer_order_rank=None, order_hour=None, payment_id="2"),
    order("d", "2017-02-22", customer_order_rank=None, restaurant_id=2, payment_id="2"),
    order("e", "2015-02-28"),
    order("e", "2015-06-01", customer_order_rank=2, amount_paid=1.0),
]
LABELS = [("a", 1), ("a", 1), ("b", 0), ("c", 0), ("d", 1), ("e", 1)]

# Customers a, b, c and d have top restaurant shares of 0.75, null, 1 and 0.5, and a and b each
# have a failed order, so their log-odds are 0, -2, 1 and -1.
TREES = [
    (
        "2017-02",
        1,
        [{"feature": "top_restaurant_perc", "border": 0.5}],
        [-1.0, 1.0],
        [3.0, 1.0],
    ),
    (
        "2017-02",
        2,
        [{"feature": "is_failed_sum", "border": 0.0}],
        [0.0, -1.0],
        [1.0, 1.0],
    ),
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("hand-worked"))
    tables = {
        "food_orders": [row.values() for row in ORDERS],
        "scoring_orders": [row.values() for row in ORDERS],
        "return_labels": LABELS,
        "saved_models": [("2017-02", 0.0, ["top_restaurant_perc", "is_failed_sum"])],
        "model_trees": TREES,
    }
    for name, rows in tables.items():
        records = [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows]
        write_parquet(table_path(data_dir, name), records, TABLE_SCHEMAS[name])
    return lambda query: query(spark, data_dir)


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def test_order_dictionary_checks(result):
    assert sorted(result(profiles.order_dictionary_checks).collect()) == [
        ("before_start", 1, 1),
        ("failed_with_rank", 1, 1),
        ("missing_value", 2, 2),
        ("negative_amount", 1, 1),
        ("rank_out_of_order", 1, 1),
        ("rank_repeated", 2, 1),
        ("repeated_row", 2, 1),
        ("success_without_rank", 2, 1),
    ]


def test_derive_order_rank(result):
    ranked_df = result(features.derive_order_rank).orderBy(
        "customer_id", "order_date", "derived_rank"
    )

    assert [row.derived_rank for row in ranked_df.collect()] == [
        1,
        2,
        3,
        None,
        4,
        None,
    ] + [1, 2] * 3


def test_enriched_orders(result):
    rows = result(features.enriched_orders).orderBy("order_date").collect()

    assert [row[13:] for row in rows] == [
        ("2016-03", "W1", "Tuesday", 1, "succeeded", "M-12", 365),
        ("2016-12", "W3", "Thursday", 0, "failed", "M-3", 76),
        ("2016-12", "W3", "Wednesday", 1, "succeeded", "M-3", 70),
        ("2016-12", "W3", "Wednesday", 1, "succeeded", "M-3", 70),
        ("2017-01", "W1", "Saturday", 1, "succeeded", "M-2", 53),
        ("2017-02", "W2", "Wednesday", 0, "failed", "M-1", 21),
        ("2017-02", "W2", "Tuesday", 1, "succeeded", "M-1", 15),
        ("2017-02", "W4", "Wednesday", 1, "succeeded", "M-1", 7),
        ("2017-02", "W4", "Tuesday", 1, "succeeded", "M-1", 1),
    ]


def test_weekly_order_frequency(result):
    assert sorted(result(features.weekly_order_frequency).collect()) == [
        ("a", 0, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0),
        ("b", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("c", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2, 0),
        ("d", 0, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_latest_order_per_outcome(result):
    rows = sorted(result(features.latest_order_per_outcome).collect())

    assert [(*row[:2], str(row.order_date), *row[3:]) for row in rows] == [
        ("a", "failed", "2017-02-08", 12, 2, 10),
        ("a", "succeeded", "2017-02-28", 19, 1, 30),
        ("b", "failed", "2016-12-15", 12, None, -4),
        ("c", "succeeded", "2016-12-21", 12, 2, 10),
        ("d", "succeeded", "2017-02-22", 12, 2, 10),
    ]


def test_customer_restaurant_shares(result):
    assert sorted(result(features.customer_restaurant_shares).collect()) == [
        ("a", 1, 3, 0.75),
        ("a", 2, 1, 0.25),
        ("c", 2, 2, 1),
        ("d", 1, 1, 0.5),
        ("d", 2, 1, 0.5),
    ]


def test_month_calendar(result):
    assert sorted(result(profiles.month_calendar).collect()) == [
        ("2015-06", 0, 1, False),
        ("2016-02", 1, 1, False),
        ("2016-03", 2, 1, False),
        ("2016-12", 3, 3, False),
        ("2017-01", 4, 1, False),
        ("2017-02", 5, 4, True),
    ]


def test_return_rates(result):
    by_rank = sorted(result(labels.return_rate_by_order_rank).collect())

    assert by_rank == [(0, 1, 1, 1), (1, 2, 0, 0), (4, 1, 1, 1)]
    assert sorted(result(labels.return_rate_by_channel).collect()) == [
        ("payment", "1", 3, 1, 1 / 3),
        ("payment", "2", 2, 2, 1),
        ("platform", "7", 4, 2, 0.5),
        ("transmission", "5", 4, 2, 0.5),
    ]


def test_precision_recall_curve(result):
    assert sorted(result(scores.precision_recall_curve).collect()) == [
        (119_202, 4, 2, 0.5, 1),
        (268_941, 3, 2, 2 / 3, 1),
        (500_000, 2, 1, 0.5, 0.5),
        (731_058, 1, 0, 0, 0),
    ]


def test_feature_response(result):
    low_bin, high_bin = sorted(result(scores.feature_response).collect())

    assert low_bin == (
        0,
        None,
        0.5,
        2,
        0.5,
        pytest.approx((sigmoid(-2) + sigmoid(-1)) / 2),
    )
    assert high_bin == (
        1,
        0.5,
        None,
        2,
        0.5,
        pytest.approx((sigmoid(0) + sigmoid(1)) / 2),
    )


def test_shap_value_summary(result):
    # Each tree's training-weighted mean is -0.5; a SHAP value is the leaf value minus that mean.
    assert sorted(result(explanations.shap_value_summary).collect()) == [
        ("is_failed_sum", 1, 2, 0, 0.5, 0.5, 0.5),
        ("is_failed_sum", 3, 2, 1, -0.5, -0.5, -0.5),
        ("top_restaurant_perc", 1, 1, 0, -0.5, -0.5, -0.5),
        ("top_restaurant_perc", 2, 1, 0.5, -0.5, -0.5, -0.5),
        ("top_restaurant_perc", 3, 1, 0.75, 1.5, 1.5, 1.5),
        ("top_restaurant_perc", 4, 1, 1, 1.5, 1.5, 1.5),
    ]


def test_feature_label_correlation(result):
    rows = collect_by_key(result(features.feature_label_correlation), "feature")

    # a, b, c and d have 3, 0, 2 and 2 successful orders, so the sum of squared deviations is 4.75.
    assert rows["is_succeeded_sum"][1:] == pytest.approx(
        (2.5, 1, 1.5 / math.sqrt(4.75))
    )
    assert rows["is_failed_sum"][1:] == pytest.approx((0.5, 0.5, 0))
    assert rows["platform_7"][1:] == (1, 1, None) and len(rows) == 55 + 4


def test_year_over_year_feature_drift(result):
    rows = collect_by_key(result(features.year_over_year_feature_drift), "feature")

    # Prior year: a paid 99 and e paid 1. Current year: a, b, c and d paid 60, -4, 20 and 20.
    assert rows["amount_paid_sum"][1:] == pytest.approx(
        (50, 24, 50, 20, 49, math.sqrt(528))
    )
    # Days since the last successful order: 1 and 274 (prior year); 1, none, 70 and 7 (current).
    assert rows["last_order_in_days_succeeded"][1:6] == (
        137.5,
        110.75,
        137.5,
        38.5,
        136.5,
    )
