"""Queries that profile the order history and its labels."""

from pyspark.sql import DataFrame, SparkSession

from secondbite.cluster import make_scratch_path
from secondbite.operators import labels, profiling, sketches
from secondbite.operators.data_quality import check_data_dictionary
from secondbite.operators.windows import orders_since
from secondbite.plans.exploration import write_exploration_report
from secondbite.sources.tables import food_orders, return_labels
from secondbite.sources.versions import read_report


def order_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full exploratory report on orders and labels, and return its one-row summary."""
    path = make_scratch_path(spark, "exploration")
    write_exploration_report(
        food_orders(spark, folder), return_labels(spark, folder), path
    )
    return read_report(spark, path, "summary")


def order_dictionary_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and customers that violate each data dictionary rule."""
    return check_data_dictionary(food_orders(spark, folder))


def order_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five earliest orders."""
    sort_columns = ["order_date", "order_hour", "customer_id"]
    return profiling.preview(food_orders(spark, folder), sort_columns)


def label_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five label rows, ordered by customer ID."""
    return profiling.preview(return_labels(spark, folder), ["customer_id"])


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per customer and rank customers by descending count."""
    return profiling.ranked_value_counts(food_orders(spark, folder), "customer_id")


def labels_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Count label rows per customer to detect duplicate keys that would fan out a join."""
    return profiling.value_counts(
        return_labels(spark, folder), "customer_id", "n_labels"
    )


def order_calendar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by month, week of month, weekday and outcome."""
    return profiling.calendar_counts(food_orders(spark, folder))


def daily_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per day over the full history."""
    return profiling.daily_trend(food_orders(spark, folder))


def first_busy_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten days with multiple orders, to show where the usable history starts."""
    return profiling.first_busy_days(food_orders(spark, folder))


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Index the months of the usable history and flag the default anchor month."""
    return profiling.month_calendar(orders_since(food_orders(spark, folder)))


def describe_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact count, mean, stddev, min, max and quartiles per numeric order column."""
    return profiling.describe_numeric(food_orders(spark, folder))


def describe_categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact count, distinct count and mode of each ID column and the order date."""
    return profiling.describe_categorical(food_orders(spark, folder))


def hour_and_rank_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal-width histograms of the order hour and the lifetime order rank."""
    return profiling.histograms(
        food_orders(spark, folder), profiling.ORDER_HISTOGRAM_BINS
    )


def pairwise_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of every pair of numeric order columns."""
    return profiling.pairwise_correlation(food_orders(spark, folder))


def restaurant_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and non-null count of ``amount_paid`` per restaurant."""
    return profiling.restaurant_profile(food_orders(spark, folder))


def price_volume_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of restaurant order count on median amount paid."""
    return profiling.price_volume_fit(restaurant_profile(spark, folder))


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between customers with orders and customers with labels."""
    return labels.label_coverage(
        food_orders(spark, folder), return_labels(spark, folder)
    )


def label_balance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each class's duplicate count, share of customers and balancing weight."""
    return labels.class_balance(return_labels(spark, folder))


def approx_numeric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of each numeric order column in a single pass, without sorting."""
    return sketches.numeric_quartiles(food_orders(spark, folder))


def approx_categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count and frequent values of each ID column and the order date."""
    return sketches.categorical_profile(food_orders(spark, folder))


def approx_restaurant_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median amount paid per restaurant."""
    return sketches.restaurant_medians(food_orders(spark, folder))


def approx_rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active customers per month and per trailing year, to size snapshots in advance."""
    return sketches.active_customers(orders_since(food_orders(spark, folder)))
