"""Tests that batched feature building and value counting match the unbatched results."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from secondbite.cluster import create_small_dataframe
from secondbite.functions.batches import GroupedTable, rebatch_by_key
from secondbite.functions.months import Month
from secondbite.ml import vectors
from secondbite.operators.features import feature_snapshots
from secondbite.operators.matrix import build_aligned_features
from secondbite.operators.vocabulary import Vocabulary
from tests.support import assert_same_rows, order, create_orders_df, get_physical_plan

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
COLUMN_VALUE_CHOICES = {
    "order_hour": [None, 0, 23, 24],
    "customer_order_rank": [None, 1, 7],
    "is_failed": [0, 0, 1, None],
    "voucher_amount": [None, None, 1.5],
    "amount_paid": [None, -3.0, 0.1, 7.25, 1e9],
    "restaurant_id": [None, 2**60, 2**60 + 1],
    "payment_id": [None, "1", "01", "unlisted"],
}


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_batched_features_match_unbatched_for_any_batch_size(
    spark, configure, batch_rows
):
    rng = random.Random(4)
    customers = [None, "a", "a ", "A"] * 12 + [
        f"c{rng.randrange(40)}" for _ in range(70)
    ]
    rows = [
        order(customer, f"2016-{rng.randint(1, 12):02}-15")
        | {
            column: rng.choice(values)
            for column, values in COLUMN_VALUE_CHOICES.items()
        }
        for customer in customers
    ]
    orders_df = create_orders_df(
        spark,
        [*rows, order("blank", "2016-06-01", **dict.fromkeys(COLUMN_VALUE_CHOICES))],
    )
    anchors = [Month.parse("2016-08"), Month.parse("2017-02")]
    vocabulary = Vocabulary.of_features(["payment_1", "payment_01", "platform_7"])
    expected = feature_snapshots(orders_df, anchors, vocabulary).toArrow()
    configure(ARROW_BATCH_SIZE_SETTING, batch_rows)

    assert_same_rows(
        feature_snapshots(orders_df, anchors, vocabulary, batched=True), expected
    )
    assert feature_snapshots(orders_df, [], vocabulary, batched=True).count() == 0


def test_aligned_features_use_one_shuffle_and_no_collect_list(spark):
    orders_df = create_orders_df(
        spark, [order("a", "2017-01-05", amount_paid=amount) for amount in (1.0, 4.0)]
    )
    features_df = build_aligned_features(
        orders_df, ["amount_paid_median", "unknown", "hour_12"]
    )
    plan = get_physical_plan(features_df)

    assert plan.count("Exchange") == 1 and "collect_list" not in plan
    assert features_df.first().features == [2.5, 0, 1]


def test_rebatch_buffers_only_last_key_group():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [3], [3, 4, 5])]
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]

    assert keys_per_batch == [[1], [2, 2], [3, 3, 4], [5]]


def test_nan_is_non_null_and_sorts_last():
    groups = GroupedTable(
        pa.table({"key": [1] * 4, "value": [math.nan, 2.0, None, 1.0]}), ["key"]
    )

    assert groups.median("value").to_pylist() == [2]
    assert math.isnan(groups.total("value")[0].as_py())


def test_bin_borders_count_values_without_explode(spark, configure, monkeypatch):
    configure(ARROW_BATCH_SIZE_SETTING, 30)
    features = [[float(idx % 2), float(idx % 5)] for idx in range(100)]
    features_df = create_small_dataframe(spark, zip(features), "features array<double>")
    calls, running_totals = [], vectors.running_totals
    monkeypatch.setattr(
        vectors,
        "running_totals",
        lambda *args: calls.append(args) or running_totals(*args),
    )

    assert vectors.compute_bin_borders(features_df, 2) == [
        pytest.approx([0]),
        pytest.approx([0, 1, 2, 3]),
    ]
    counts_df = calls[0][0]
    assert "Generate" not in get_physical_plan(counts_df)
    assert {
        (idx, value): count for idx, value, count in counts_df.collect()
    } == Counter(entry for vector in features for entry in enumerate(vector))
