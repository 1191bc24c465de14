"""Time window filters for the order history, and row-level columns derived within a window."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, datediff, expr, lit, when

from secondbite.functions import dates
from secondbite.functions.months import Month, subtract_months

# The first day of regular business; earlier orders are outliers.
HISTORY_START = date(2015, 3, 1)
# A year of orders covers every holiday once.
WINDOW_MONTHS = 12
# Placeholder for the latest date of an empty history, whose windows are empty for any date.
NO_ORDERS_DATE = date(1970, 1, 1)


def latest_order_date(orders: DataFrame) -> date:
    """Collect the latest order date, so that window bounds can be pushed down as literals."""
    return orders.agg(F.max("order_date")).first()[0] or NO_ORDERS_DATE


def latest_month(orders: DataFrame) -> Month:
    """Return the month of the latest order, which is the default window anchor."""
    return Month.of(latest_order_date(orders))


def orders_since(orders: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Return the orders dated on or after ``start``."""
    return orders.filter(col("order_date") >= day_literal(start))


def in_months(first: Month, last: Month) -> Column:
    """Return a predicate for orders in the months ``first`` to ``last``, inclusive."""
    start = max(first, Month.of(date.min)).first_day
    end = min(last, Month.of(date.max)).last_day
    return expr(f"order_date >= DATE '{start}' AND order_date <= DATE '{end}'")


def in_window(anchor: Month) -> Column:
    """Return a predicate for orders in the 12 calendar months ending with ``anchor``."""
    return in_months(window_start(anchor), anchor)


def window_start(anchor: Month) -> Month:
    """Return the first month of the window ending with ``anchor``."""
    return anchor - (WINDOW_MONTHS - 1)


def month_window(orders: DataFrame, anchor: Month | None = None) -> DataFrame:
    """Return the orders in the 12 calendar months ending with ``anchor`` or the latest month."""
    return orders.filter(in_window(anchor or latest_month(orders)))


def trailing_window(orders: DataFrame, latest_date: date | None = None) -> DataFrame:
    """Return the orders since 11 months before the latest order date, at day granularity."""
    return orders_since(
        orders,
        subtract_months(latest_date or latest_order_date(orders), WINDOW_MONTHS - 1),
    )


def day_literal(day: date) -> Column:
    """Return a date literal that is independent of the submitting machine's time zone."""
    return expr(f"DATE '{day.isoformat()}'")


def outcome() -> Column:
    """Return the order outcome as ``failed`` or ``succeeded``."""
    return when(col("is_failed") == 1, "failed").otherwise("succeeded")


def enrich_orders(orders: DataFrame, anchor: Month | None = None) -> DataFrame:
    """Filter orders to the window and add calendar, outcome and age columns."""
    anchor = anchor or latest_month(orders)
    order_date = col("order_date")
    return month_window(orders, anchor).withColumns(
        {
            "year_month": dates.year_month(order_date),
            "week_in_month": dates.week_in_month(order_date),
            "weekday": dates.weekday_name(order_date),
            "is_succeeded": 1 - col("is_failed"),
            "outcome": outcome(),
            "month_lag": concat(
                lit("M-"), dates.month_lag(order_date, lit(anchor.index))
            ),
            "age_in_days": datediff(day_literal(anchor.last_day), order_date) + 1,
        }
    )


def cast_ids_to_string(df: DataFrame) -> DataFrame:
    """Cast every column whose name contains ``_id`` to string, preserving nulls."""
    return df.withColumns(
        {name: df[name].cast("string") for name in df.columns if "_id" in name}
    )
