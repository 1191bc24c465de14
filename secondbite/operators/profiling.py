"""Exact profiling of an order history: counts, summary statistics, histograms and trends."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    desc,
    floor,
    lead,
    least,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from secondbite.cluster import checkpoint, create_small_dataframe
from secondbite.functions import arrays, dates
from secondbite.functions.statistics import correlation, varies
from secondbite.operators import windows
from secondbite.operators.ranking import exact_quantiles
from secondbite.operators.skew import lookup_join, split_hot_keys
from secondbite.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
ORDER_HISTOGRAM_BINS = {"order_hour": 10, "customer_order_rank": 50}


def value_counts(
    df: DataFrame, column: str, count_column: str = "n_orders"
) -> DataFrame:
    """Count the rows for each non-null value of a column."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_column))
    )


def ranked_value_counts(
    df: DataFrame, column: str, count_column: str = "n_orders"
) -> DataFrame:
    """Return value counts with their descending frequency rank in ``place``; ties share a rank.

    Only the distinct counts are ranked, and n rows produce at most sqrt(2n) of them.
    """
    counts = checkpoint(value_counts(df, column, count_column))
    rank = F.sum("count").over(Window.orderBy(desc(count_column))) - col("count") + 1
    ranks = checkpoint(counts.groupBy(count_column).count().withColumn("place", rank))
    return lookup_join(counts, ranks, count_column).select(
        column, count_column, "place"
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return the name and data type of each column."""
    return create_small_dataframe(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, dropping null values."""
    values = [col(name).cast(value_type).alias(name) for name in columns]
    return df.unpivot([], values, "column_name", "value").filter(
        col("value").isNotNull()
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    values = unpivot_columns(df, columns, "double")
    moments = values.groupBy("column_name").agg(
        count("*").alias("n_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    )
    order_statistics = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    quantiles = exact_quantiles(values, ["column_name"], "value", order_statistics)
    return _fill_missing_column_stats(
        moments.join(quantiles, "column_name"), columns, ["n_values"]
    )


def describe_categorical(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute count, distinct count and mode per column, breaking ties lexicographically."""
    mode = F.min(struct((-col("count")).alias("rarity"), "value"))
    stats = (
        unpivot_columns(df, columns, "string")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_values"),
            count("*").alias("n_distinct"),
            mode["value"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )
    return _fill_missing_column_stats(stats, columns, ["n_values", "n_distinct"])


def _fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each column that has no non-null values, with ``count_columns`` set to 0."""
    column_names = create_small_dataframe(
        stats.sparkSession, zip(columns), "column_name string"
    )
    return column_names.join(stats, "column_name", "left").fillna(
        0, list(count_columns)
    )


def histograms(
    df: DataFrame,
    bins: dict[str, int],
    ranges: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Compute equal-width histograms with the given bin count per column, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant column's range
    is widened by 0.5 on each side. Passing each column's min and max as ``ranges`` saves one scan.
    """
    ranges = (
        ranges
        or df.select(
            *[
                array(F.min(name), F.max(name)).cast("array<double>").alias(name)
                for name in bins
            ]
        ).first()
    )
    bin_rows, bin_exprs = [], []
    for name, num_bins in bins.items():
        low, high = ranges[name]
        bin_no = lit(None)
        if low is not None:
            low, width = (low - 0.5, 1.0) if low == high else (low, high - low)
            edges = [low + width * i / num_bins for i in range(num_bins + 1)]
            bin_rows += [(name, i + 1, edges[i], edges[i + 1]) for i in range(num_bins)]
            # Multiply first to keep integers exact, so one on a bin edge gets the correct bin.
            bin_index = floor((col(name) - low) * num_bins / width)
            bin_no = when(col(name).isNotNull(), least(bin_index + 1, lit(num_bins)))
        bin_exprs.append(bin_no.cast("int").alias(name))

    keys = ["column_name", "bin_no"]
    counts = (
        df.unpivot([], bin_exprs, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("n_orders"))
    )
    all_bins = create_small_dataframe(
        df.sparkSession,
        bin_rows,
        "column_name string, bin_no int, lower_edge double, upper_edge double",
    )
    return all_bins.join(counts, keys, "left").fillna(0, ["n_orders"])


def pairwise_correlation(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over rows where both are non-null."""
    pairs = [(pair_id, *pair) for pair_id, pair in enumerate(combinations(columns, 2))]
    stack_args = ", ".join(
        f"{pair_id}, double(`{a}`), double(`{b}`)" for pair_id, a, b in pairs
    )
    stats = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            count("*").alias("n_pairs"),
            correlation(col("a"), col("b")).alias("correlation"),
        )
    )
    pair_names = create_small_dataframe(
        df.sparkSession, pairs, "pair int, column_a string, column_b string"
    )
    return pair_names.join(stats, "pair", "left").drop("pair").fillna(0, ["n_pairs"])


def restaurant_profile(orders: DataFrame) -> DataFrame:
    """Compute the exact median and non-null count of ``amount_paid`` per restaurant."""
    amounts = orders.filter(col("restaurant_id").isNotNull()).select(
        "restaurant_id", "amount_paid"
    )
    regular_orders, hot_orders = split_hot_keys(amounts, "restaurant_id")
    count_expr = count("amount_paid").alias("amount_paid_count")
    profile = (
        regular_orders.groupBy("restaurant_id")
        .agg(sort_array(collect_list("amount_paid")).alias("paid"), count_expr)
        .selectExpr(
            "restaurant_id",
            f"{arrays.median('paid')} AS amount_paid_median",
            "amount_paid_count",
        )
    )
    if hot_orders is None:
        return profile
    medians = exact_quantiles(
        hot_orders, ["restaurant_id"], "amount_paid", {"amount_paid_median": 0.5}
    )
    counts = hot_orders.groupBy("restaurant_id").agg(count_expr)
    return profile.unionByName(counts.join(medians, "restaurant_id", "left"))


def price_volume_fit(profile: DataFrame, min_orders: int = 3) -> DataFrame:
    """Fit a least-squares regression of order count on median price over a restaurant profile."""
    price = col("amount_paid_median")
    volume = col("amount_paid_count")
    return profile.filter(volume >= min_orders).agg(
        count("*").alias("n_restaurants"),
        when(varies(price), regr_slope(volume, price)).alias("slope"),
        when(varies(price), regr_intercept(volume, price)).alias("intercept"),
    )


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, with other columns as deterministic tie-breakers."""
    columns = [*order_by, *[name for name in df.columns if name not in order_by]]
    sort_keys = [asc_nulls_last(name) for name in columns]
    row_no = row_number().over(Window.orderBy(*sort_keys)).alias("row_no")
    return df.orderBy(*sort_keys).limit(num_rows).select(row_no, "*")


def daily_trend(orders: DataFrame) -> DataFrame:
    """Count orders per day, omitting days without orders."""
    return value_counts(orders, "order_date")


def first_busy_days(
    orders: DataFrame, threshold: int = 1, num_days: int = 10
) -> DataFrame:
    """Return the earliest days with over ``threshold`` orders, when regular business begins."""
    busy_days = daily_trend(orders).filter(col("n_orders") > threshold)
    return busy_days.orderBy("order_date").limit(num_days)


def month_calendar(orders: DataFrame) -> DataFrame:
    """Return the months with orders, indexed from 0, flagging the latest as the default anchor."""
    by_month = Window.orderBy("year_month")
    return (
        daily_trend(orders)
        .groupBy(dates.year_month(col("order_date")).alias("year_month"))
        .agg(F.sum("n_orders").alias("n_orders"))
        .select(
            "year_month",
            (row_number().over(by_month) - 1).alias("month_index"),
            "n_orders",
            lead("year_month").over(by_month).isNull().alias("is_default_anchor"),
        )
    )


def calendar_counts(
    orders: DataFrame, start: date = windows.HISTORY_START
) -> DataFrame:
    """Count latest-window orders by month, week and weekday, and all since ``start`` by outcome."""
    order_date = col("order_date")
    in_window = windows.in_window(windows.latest_month(orders))
    since_start = order_date >= windows.day_literal(start)
    categories = [
        when(in_window, dates.year_month(order_date)).alias("year_month"),
        when(in_window, dates.week_in_month(order_date)).alias("week_in_month"),
        when(in_window, dates.weekday_name(order_date)).alias("weekday"),
        when(since_start, col("is_failed").cast("string")).alias("is_failed"),
    ]
    return (
        orders.groupBy("order_date", "is_failed")
        .count()
        .unpivot(["count"], categories, "dimension", "category")
        .filter(col("category").isNotNull())
        .groupBy("dimension", "category")
        .agg(F.sum("count").alias("n_orders"))
    )
