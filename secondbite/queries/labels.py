"""Queries for returning-customer labels, return rates, samples and dataset splits."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from secondbite.cluster import checkpoint
from secondbite.operators import labels, splits, windows
from secondbite.sources.tables import food_orders, return_labels

# Enough customers for a quick model comparison.
SAMPLE_SHARE = Fraction(1, 20)


def active_customer_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels of customers who ordered in the train command's trailing window."""
    recent_orders = windows.trailing_window(food_orders(spark, folder))
    return labels.active_labels(recent_orders, return_labels(spark, folder))


def forward_return_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each past anchor month's active customers by whether they reordered in six months."""
    return labels.forward_labels(food_orders(spark, folder))


def return_rate_by_order_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the customer return rate by highest lifetime order rank."""
    return labels.return_rate_by_order_rank(
        _last_year_orders(spark, folder), return_labels(spark, folder)
    )


def return_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the customer return rate for each payment method, platform and transmission route."""
    return labels.return_rate_by_channel(
        _last_year_orders(spark, folder), return_labels(spark, folder)
    )


def sample_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all labelled customers in a reproducible random order and flag an exact 5% sample."""
    return splits.sample_customers(_labelled_customers(spark, folder), SAMPLE_SHARE)


def train_validation_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled customers 72/8/20 into stratified train, validation and test sets."""
    return splits.train_validation_test_split(_labelled_customers(spark, folder))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the labelled customers to five folds, stratified by label."""
    return splits.stratified_folds(_labelled_customers(spark, folder))


def _last_year_orders(spark: SparkSession, folder: str) -> DataFrame:
    return windows.month_window(food_orders(spark, folder))


def _labelled_customers(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint(
        labels.active_labels(
            _last_year_orders(spark, folder), return_labels(spark, folder)
        )
    )
