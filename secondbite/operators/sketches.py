"""Approximate profiles. Each reads the orders once and shuffles only sketches of bounded size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from secondbite.functions import dates
from secondbite.operators.profiling import QUARTILES
from secondbite.operators.windows import WINDOW_MONTHS
from secondbite.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_DISTINCT_SKETCH_BITS = 14
# This many counters keep the frequency error below 0.04% of the column's value count.
_TRACKED_VALUES = 10_000


def numeric_quartiles(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, accuracy: int = 10_000
) -> DataFrame:
    """Return each column's exact count, min and max, and quartiles with rank error 1 / accuracy."""

    def build_agg_exprs(column: str) -> list[str]:
        value = f"double({column})"
        fractions = ", ".join(map(str, QUARTILES.values()))
        quartiles = f"percentile_approx({value}, array({fractions}), {accuracy})"
        return [
            f"min({value}) AS min_value",
            *[
                f"{quartiles}[{index}] AS {name}"
                for index, name in enumerate(QUARTILES)
            ],
            f"max({value}) AS max_value",
        ]

    return _aggregate_per_column(df, columns, build_agg_exprs)


def categorical_profile(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return each column's exact count, and its approximate distinct count and mode, if any."""

    def build_agg_exprs(column: str) -> list[str]:
        non_null = f"FILTER (WHERE {column} IS NOT NULL)"
        sketch = (
            f"hll_sketch_agg(xxhash64({column}), {_DISTINCT_SKETCH_BITS}) {non_null}"
        )
        top = f"get(approx_top_k({column}, 1, {_TRACKED_VALUES}) {non_null}, 0)"
        return [
            f"hll_sketch_estimate({sketch}) AS approx_distinct",
            f"string({top}.item) AS top_value",
            f"{top}.count AS top_count",
        ]

    return _aggregate_per_column(df, columns, build_agg_exprs)


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_agg_exprs: Callable[[str], list[str]]
) -> DataFrame:
    """Aggregate all columns in a single pass, then unpivot the result to one row per column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            *map(expr, build_agg_exprs(f"`{name}`")),
        )
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("rows")).select(inline("rows"))


def restaurant_medians(orders: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return each restaurant's ``amount_paid`` count and median (rank error 1 / accuracy)."""
    return (
        orders.filter(col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            count("amount_paid").alias("amount_paid_count"),
            percentile_approx("amount_paid", 0.5, accuracy).alias("approx_median"),
        )
    )


def active_customers(orders: DataFrame) -> DataFrame:
    """Return monthly order counts with estimated monthly and rolling 12-month distinct customers.

    Merging monthly sketches avoids replicating each order for every window it belongs to.
    """
    window = Window.orderBy("month").rangeBetween(1 - WINDOW_MONTHS, 0)
    return (
        orders.groupBy(dates.month_index(col("order_date")).alias("month"))
        .agg(
            count("*").alias("n_orders"),
            hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("customers"),
        )
        .withColumn("in_window", hll_union_agg("customers").over(window))
        .select(
            dates.format_month_index(col("month")).alias("year_month"),
            "n_orders",
            hll_sketch_estimate("customers").alias("month_customers"),
            hll_sketch_estimate("in_window").alias("window_customers"),
        )
    )
