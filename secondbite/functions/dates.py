"""Date column expressions. They avoid timestamp conversion, so they are time zone independent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    dayofmonth,
    floor,
    get,
    least,
    lit,
    make_date,
    month,
    substring,
    weekday,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKS_PER_MONTH = 4


def year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date_col.cast("string"), 1, 7)


def month_index(date_col: Column) -> Column:
    """Return the number of months since January of year 0, matching ``Month.index``."""
    return year(date_col) * 12 + month(date_col) - 1


def format_month_index(index: Column) -> Column:
    """Format a month index as ``yyyy-MM``."""
    return year_month(make_date(floor(index / 12), index % 12 + 1, lit(1)))


def week_number(date_col: Column) -> Column:
    """Return the week of the month: 1 for days 1-7, 2 for 8-14, 3 for 15-21 and 4 otherwise."""
    return least(ceil(dayofmonth(date_col) / 7), lit(WEEKS_PER_MONTH)).cast("int")


def week_in_month(date_col: Column) -> Column:
    """Return the week of the month as ``W1`` to ``W4``."""
    return concat(lit("W"), week_number(date_col))


def weekday_name(date_col: Column) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(list(WEEKDAYS)), weekday(date_col))


def month_lag(date_col: Column, anchor_index: Column) -> Column:
    """Return the lag in months: 1 for the anchor month, 2 for the previous month, and so on."""
    return anchor_index - month_index(date_col) + 1
