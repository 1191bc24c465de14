"""Exploratory data analysis of a new order history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from secondbite.cluster import checkpoint, run_concurrently
from secondbite.functions import dates
from secondbite.operators import profiling, windows
from secondbite.operators.labels import (
    class_balance,
    deduplicate_labels,
    label_coverage,
)
from secondbite.schema import LABEL
from secondbite.sources.versions import write_report


def write_exploration_report(
    orders: DataFrame, labels: DataFrame, path: str, start: date = windows.HISTORY_START
) -> str:
    """Write a profiling report for the orders and their labels, and return its folder.

    Intermediate results shared by several tables, such as the daily counts, are computed once.
    """
    spark = orders.sparkSession
    numeric, categorical, restaurants, daily_counts = run_concurrently(
        spark,
        lambda: checkpoint(profiling.describe_numeric(orders)),
        lambda: checkpoint(profiling.describe_categorical(orders)),
        lambda: checkpoint(profiling.restaurant_profile(orders)),
        lambda: checkpoint(orders.groupBy("order_date", "is_failed").count()),
    )
    ranges = {
        row.column_name: (row.min_value, row.max_value) for row in numeric.collect()
    }
    customer_count = categorical.filter("column_name = 'customer_id'").select(
        "n_distinct"
    )
    tables = {
        "summary": _build_summary(
            daily_counts, len(orders.columns), customer_count, labels, start
        ),
        "categorical_profile": categorical,
        "numeric_profile": numeric,
        "label_coverage": label_coverage(orders, labels),
        "class_balance": class_balance(labels),
        "histograms": profiling.histograms(
            orders, profiling.ORDER_HISTOGRAM_BINS, ranges
        ),
        "daily_trend": daily_counts.groupBy("order_date").agg(
            F.sum("count").alias("n_orders")
        ),
        "restaurant_profile": restaurants,
        "price_volume_fit": profiling.price_volume_fit(restaurants),
        "column_types": profiling.column_types(orders),
    }
    return write_report(spark, path, tables)


def _build_summary(
    daily_counts: DataFrame,
    n_columns: int,
    customer_count: DataFrame,
    labels: DataFrame,
    start: date,
) -> DataFrame:
    """Return a one-row summary of the full history, the orders since ``start`` and the labels."""
    order_date = col("order_date")
    n_orders = col("count")
    in_range = order_date >= windows.day_literal(start)
    label_counts = deduplicate_labels(labels).agg(
        struct(
            count("*").alias("n_labelled"),
            count_if(col(LABEL) == 1).alias("n_returning"),
        )
    )
    summary = daily_counts.agg(
        zeroifnull(F.sum(n_orders)).alias("n_orders"),
        lit(n_columns).alias("n_columns"),
        customer_count.scalar().alias("n_customers"),
        F.min(order_date).alias("first_date"),
        zeroifnull(F.sum(when(in_range, n_orders))).alias("n_kept"),
        zeroifnull(F.sum(when(in_range, n_orders * col("is_failed")))).alias(
            "n_kept_failed"
        ),
        count_distinct(when(in_range, dates.month_index(order_date))).alias(
            "n_kept_months"
        ),
        F.min(when(in_range, order_date)).alias("first_kept_date"),
        F.max(when(in_range, order_date)).alias("last_kept_date"),
    )
    return summary.withColumn("labels", label_counts.scalar()).select(
        *summary.columns, "labels.*"
    )
