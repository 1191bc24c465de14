"""Per-customer order views that are not part of the wide feature table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from secondbite.cluster import checkpoint
from secondbite.functions import dates
from secondbite.functions.months import Month
from secondbite.operators import windows
from secondbite.operators.ranking import running_totals
from secondbite.operators.skew import split_and_repartition, lookup_join, split_hot_keys
from secondbite.operators.vocabulary import channel_codes
from secondbite.schema import CHANNELS


def weekly_frequency(
    orders: DataFrame, anchor: Month | None = None, months: int = 3
) -> DataFrame:
    """Count successful orders per week of the last ``months`` for each customer in the window."""
    anchor = anchor or windows.latest_month(orders)
    order_date = col("order_date")
    order_weeks = windows.month_window(orders, anchor).select(
        "customer_id",
        when(
            col("is_failed") == 0, dates.month_lag(order_date, lit(anchor.index))
        ).alias("lag"),
        dates.week_number(order_date).alias("week"),
    )
    count_exprs = [
        expr(f"count_if(lag = {lag} AND week = {week}) AS numOfOrders_M_{lag}_W{week}")
        for lag in range(1, months + 1)
        for week in range(1, dates.WEEKS_PER_MONTH + 1)
    ]
    return order_weeks.groupBy("customer_id").agg(*count_exprs)


def channel_shares(orders: DataFrame) -> DataFrame:
    """Return the latest window's channel shares in long format, for every code in the history.

    Only codes a customer used are counted; the rest are joined in last with a zero share. Regular
    customers are aggregated after the shuffle, in tasks of bounded size, and hot keys before it.
    """
    code_columns = [f"{channel}_id" for channel in CHANNELS]
    combinations = orders.select(code_columns).distinct()
    codes = checkpoint(
        channel_codes(combinations).filter(col("code").isNotNull()).distinct()
    )
    count_entry = when(col("code").isNotNull(), struct("code", "count"))
    # Unlike an unpivot, this preserves the partitioning by customer.
    channel_structs = ", ".join(
        f"struct('{name}' AS family, {name}_id AS code)" for name in CHANNELS
    )

    def count_codes(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("customer_id", f"inline(array({channel_structs}))")
            .groupBy("customer_id", "family", "code")
            .count()
            .groupBy("customer_id", "family")
            .agg(
                map_from_entries(collect_list(count_entry)).alias("counts"),
                F.sum(count_entry["count"]).alias("total"),
            )
        )

    recent_orders = windows.month_window(orders).select("customer_id", *code_columns)
    regular_df, hot_df = split_and_repartition(
        recent_orders, "customer_id", copies=len(CHANNELS)
    )
    code_counts = count_codes(regular_df)
    if hot_df is not None:
        code_counts = code_counts.union(count_codes(hot_df))
    share = zeroifnull(try_element_at("counts", "code") / col("total")).alias(
        "order_share"
    )
    return lookup_join(code_counts, codes, "family").select(
        "customer_id", "family", "code", share
    )


def category_shares(orders: DataFrame, category_col: str) -> DataFrame:
    """Compute order counts and shares per customer and category, excluding null categories.

    The long format suits high-cardinality categories, such as restaurants.
    """

    def count_pairs(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", category_col).agg(count("*").alias("n_orders"))

    non_null_df = orders.filter(col(category_col).isNotNull()).select(
        "customer_id", category_col
    )
    regular_df, hot_df = split_hot_keys(non_null_df, "customer_id")
    total = F.sum("n_orders")
    pair_counts = count_pairs(regular_df.repartition("customer_id")).withColumn(
        "total", total.over(Window.partitionBy("customer_id"))
    )
    if hot_df is not None:
        # Wrap the join key in a struct to make the join null-safe.
        hot_counts = checkpoint(
            count_pairs(hot_df).withColumn("customer", struct("customer_id"))
        )
        totals = hot_counts.groupBy("customer").agg(total.alias("total"))
        pair_counts = pair_counts.unionByName(
            lookup_join(hot_counts, totals, "customer").drop("customer")
        )
    return pair_counts.withColumn("order_share", col("n_orders") / col("total")).drop(
        "total"
    )


def latest_per_outcome(orders: DataFrame) -> DataFrame:
    """Return each customer's latest failed order and latest successful order.

    Taking the max of a struct keeps a row's columns together and, unlike a window, allows partial
    aggregation: each task reduces a hot customer to two rows before the shuffle.
    """
    latest = F.max(struct("order_date", "order_hour", "restaurant_id", "amount_paid"))
    return (
        orders.groupBy("customer_id", "is_failed")
        .agg(latest.alias("latest"))
        .select("customer_id", windows.outcome().alias("outcome"), "latest.*")
    )


def with_derived_rank(orders: DataFrame) -> DataFrame:
    """Add ``derived_rank``, numbering each customer's successful orders chronologically from 1."""
    sort_keys = list(
        map(asc_nulls_last, ["order_date", "order_hour", "customer_order_rank"])
    )
    success_flag = 1 - col("is_failed")
    customer_window = Window.partitionBy("customer_id").orderBy(*sort_keys)

    regular_df, hot_df = split_hot_keys(orders, "customer_id")
    cumulative_counts = regular_df.withColumn(
        "successes",
        F.sum(success_flag).over(
            customer_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    if hot_df is not None:
        hot_counts = running_totals(
            hot_df, ["customer_id"], sort_keys, {"successes": success_flag}
        )
        cumulative_counts = cumulative_counts.unionByName(
            hot_counts.drop("successes_total")
        )
    rank = when(success_flag == 1, col("successes"))
    return cumulative_counts.select(*orders.columns, rank.alias("derived_rank"))
