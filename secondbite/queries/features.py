"""Queries that filter the order history to a time window and build per-customer features."""

from pyspark.sql import DataFrame, SparkSession

from secondbite.cluster import checkpoint, make_scratch_path
from secondbite.operators import (
    customer_orders,
    feature_stats,
    features,
    vocabulary,
    windows,
)
from secondbite.operators.labels import ROLLING_ANCHORS, join_labels, matured_anchors
from secondbite.operators.matrix import build_labelled_matrix
from secondbite.operators.messages import deduplicate_messages, append_feed_orders
from secondbite.plans.feature_checkpoint import load_feature_table, save_feature_blocks
from secondbite.sources.tables import food_orders, read_table, return_labels
from secondbite.sources.versions import read_report, write_report


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last twelve full months of orders, with calendar, outcome and age columns."""
    return windows.enrich_orders(food_orders(spark, folder))


def trailing_year_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train command's orders: those within exactly eleven months of the latest one."""
    return windows.trailing_window(food_orders(spark, folder))


def derive_order_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each successful order's lifetime rank from the history, keeping the recorded rank."""
    columns = [
        "customer_id",
        "order_date",
        "order_hour",
        "is_failed",
        "customer_order_rank",
    ]
    return customer_orders.with_derived_rank(food_orders(spark, folder).select(columns))


def latest_order_per_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest failed and successful orders in the last twelve months."""
    return customer_orders.latest_per_outcome(
        windows.month_window(food_orders(spark, folder))
    )


def feature_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """List the share features for every hour and channel code seen in the full history."""
    return vocabulary.share_features(food_orders(spark, folder))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide feature table, with one row per customer active in the last twelve months."""
    return features.customer_features(food_orders(spark, folder))


def monthly_order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count each customer's successful orders in each of the last twelve months."""
    return features.customer_features(
        food_orders(spark, folder), blocks=["monthly_frequency"]
    )


def weekly_order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count each customer's successful orders in the twelve weeks of the last three months."""
    return customer_orders.weekly_frequency(food_orders(spark, folder))


def order_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days since each customer's last failed and last successful order."""
    return features.customer_features(food_orders(spark, folder), blocks=["recency"])


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's total and median voucher amount, delivery fee and amount paid."""
    return features.customer_features(food_orders(spark, folder), blocks=["spend"])


def customer_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's highest order rank and failed and successful order counts."""
    return features.customer_features(food_orders(spark, folder), blocks=["loyalty"])


def hour_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's share of orders by hour of day."""
    return features.customer_features(food_orders(spark, folder), blocks=["hour"])


def weekday_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's share of orders by day of week."""
    return features.customer_features(food_orders(spark, folder), blocks=["weekday"])


def payment_platform_transmission_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's payment, platform and transmission shares in long format."""
    return customer_orders.channel_shares(food_orders(spark, folder))


def top_restaurant_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's share of orders placed with their most frequent restaurant."""
    return features.customer_features(
        food_orders(spark, folder), blocks=["top_restaurant"]
    )


def customer_restaurant_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's order count and share of orders by restaurant."""
    recent_orders = windows.month_window(food_orders(spark, folder))
    return customer_orders.category_shares(recent_orders, "restaurant_id")


def rolling_feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Build a point-in-time feature snapshot for each anchor month whose labels have matured."""
    orders = food_orders(spark, folder)
    latest_date, codes = vocabulary.get_latest_date_and_vocabulary(orders)
    return features.feature_snapshots(
        orders, matured_anchors(ROLLING_ANCHORS, latest_date), codes
    )


def feature_checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpoint the ten feature blocks, then rebuild the labelled feature table from them."""
    path = make_scratch_path(spark, "feature-blocks")
    save_feature_blocks(food_orders(spark, folder), path)
    return join_labels(load_feature_table(spark, path), return_labels(spark, folder))


def csv_checkpoint_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Save the feature blocks as CSV, refresh them with feed orders appended, and reload them."""
    path = make_scratch_path(spark, "csv-blocks")
    history = food_orders(spark, folder)
    save_feature_blocks(history, path, csv=True)
    messages = checkpoint(deduplicate_messages(read_table(spark, folder, "order_feed")))
    save_feature_blocks(append_feed_orders(history, messages), path, csv=True)
    return load_feature_table(spark, path)


def labelled_training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's label and feature array, with feature ``names`` in column metadata."""
    matrix = build_labelled_matrix(
        food_orders(spark, folder), return_labels(spark, folder)
    )
    return matrix.rows.withMetadata("features", {"names": list(matrix.names)})


def min_max_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Save each training feature's range, then min-max scale to [0, 1] using the saved ranges."""
    orders = food_orders(spark, folder)
    labels = return_labels(spark, folder)
    matrix = build_labelled_matrix(orders, labels).checkpointed()
    path = make_scratch_path(spark, "feature-ranges")
    write_report(spark, path, {"ranges": feature_stats.feature_ranges(matrix)})
    scaled = feature_stats.min_max_scale(matrix, read_report(spark, path, "ranges"))
    return scaled.select("customer_id", "scaled")


def feature_label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's correlation with the returning-customer label."""
    matrix = build_labelled_matrix(
        food_orders(spark, folder), return_labels(spark, folder)
    )
    return feature_stats.label_correlation(matrix)


def year_over_year_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feature's distribution year over year to help diagnose model degradation."""
    return feature_stats.feature_drift(food_orders(spark, folder))
