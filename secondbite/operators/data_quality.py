"""Data quality checks that validate an order history against its data dictionary."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from secondbite.cluster import checkpoint
from secondbite.operators.skew import lookup_join
from secondbite.operators.windows import HISTORY_START, day_literal
from secondbite.schema import AMOUNT_COLUMNS, ORDER_COLUMNS

_RANK = "customer_order_rank"


def check_data_dictionary(
    orders: DataFrame, start_date: date = HISTORY_START
) -> DataFrame:
    """Count the rows, including duplicates, and distinct customers that violate each rule.

    Rules use grouped counts rather than pairwise row comparisons, so shared accounts and heavily
    duplicated rows are partially aggregated before the shuffle.
    """
    rank = col(_RANK)
    is_failed = col("is_failed") == 1
    row_rules = {
        "failed_with_rank": is_failed & rank.isNotNull(),
        "success_without_rank": ~is_failed & rank.isNull(),
        "negative_amount": least(*AMOUNT_COLUMNS) < 0,
        "before_start": col("order_date") < day_literal(start_date),
        "missing_value": reduce(
            or_, [isnull(name) for name in ORDER_COLUMNS if name != _RANK]
        ),
        "repeated_row": col("count") > 1,
    }
    ranked_orders = orders.filter(rank.isNotNull())
    violation_counts = [
        _count_violations(orders.groupBy(*ORDER_COLUMNS).count(), row_rules),
        _count_violations(
            ranked_orders.groupBy("customer_id", _RANK).count(),
            {"rank_repeated": col("count") > 1},
        ),
        _count_violations(
            _with_previous_max_rank(ranked_orders),
            {"rank_out_of_order": rank < col("earlier_top")},
        ),
    ]
    return reduce(DataFrame.unionByName, violation_counts)


def _with_previous_max_rank(ranked_orders: DataFrame) -> DataFrame:
    """Return orders from the few days on which a customer has a rank below an earlier day's max."""
    # One row per day, so the date range bounds the window size for any customer.
    previous_days_window = (
        Window.partitionBy("customer_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_days = checkpoint(
        ranked_orders.groupBy("customer_id", "order_date")
        .agg(F.min(_RANK).alias("lowest"), F.max(_RANK).alias("highest"))
        .withColumn("earlier_top", F.max("highest").over(previous_days_window))
        .filter(col("lowest") < col("earlier_top"))
    )
    candidate_orders = lookup_join(
        ranked_orders, out_of_order_days, ["customer_id", "order_date"]
    )
    return candidate_orders.withColumn("count", lit(1))


def _count_violations(
    order_counts: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Count violations per rule. Each input row represents ``count`` orders of one customer."""
    customer_violations = (
        order_counts.filter(reduce(or_, rules.values()))
        .groupBy("customer_id")
        .agg(
            *[
                F.sum(when(is_violation, col("count"))).alias(name)
                for name, is_violation in rules.items()
            ]
        )
    )
    totals = [
        struct(
            lit(name).alias("rule_name"),
            zeroifnull(F.sum(name)).alias("n_rows"),
            count(name).alias("n_customers"),
        )
        for name in rules
    ]
    return customer_violations.agg(array(*totals).alias("totals")).select(
        inline("totals")
    )
