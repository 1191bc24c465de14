"""Partition counts scale with order volume, bounding task size without changing results."""

import pytest

from secondbite.functions.months import Month
from secondbite.operators import customer_orders, features
from secondbite.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from secondbite.operators.vocabulary import Vocabulary
from tests.support import assert_same_rows, order, create_orders_df


@pytest.fixture
def orders(spark, configure):
    # At this threshold the skew probe samples every row, so its estimate is exact.
    configure(HOT_KEY_ROWS_SETTING, 500)
    rows = [
        order(f"c{i % 40}", "2017-01-05", payment_id=str(i % 3)) for i in range(120)
    ]
    return create_orders_df(spark, rows)


def test_snapshot_partitions_scale_with_orders_and_windows(orders, configure):
    anchors = [Month.parse("2017-01"), Month.parse("2017-05")]
    vocab = Vocabulary.of_features([])
    baseline_df = features.feature_snapshots(orders, anchors, vocab, ["spend"])
    configure(TASK_ROWS_SETTING, 10)
    repartitioned_df = features.feature_snapshots(orders, anchors, vocab, ["spend"])

    assert repartitioned_df.rdd.getNumPartitions() == 18
    assert_same_rows(repartitioned_df, baseline_df)


def test_channel_share_partitions_scale_with_orders_and_channels(orders, configure):
    baseline_df = customer_orders.channel_shares(orders)
    configure(TASK_ROWS_SETTING, 20)
    repartitioned_df = customer_orders.channel_shares(orders)

    assert repartitioned_df.rdd.getNumPartitions() == 18
    assert_same_rows(repartitioned_df, baseline_df)
