"""DuckDB SQL for the exact data profiling queries."""

from collections.abc import Sequence
from itertools import combinations

from secondbite.queries.features_sql import LAST_YEAR, WEEK_IN_MONTH
from secondbite.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, ORDER_COLUMNS

_USABLE = "order_date >= DATE '2015-03-01'"


def _unpivot_columns(columns: Sequence[str], value_type: str) -> str:
    selects = [
        f"SELECT '{name}' AS column_name, {name}::{value_type} AS x FROM food_orders"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


ORDER_EXPLORATION_REPORT = f"""
    SELECT count(*) AS n_orders, 13 AS n_columns, count(DISTINCT customer_id) AS n_customers,
           min(order_date) AS first_date,
           count(*) FILTER ({_USABLE}) AS n_kept,
           count(*) FILTER ({_USABLE} AND is_failed = 1) AS n_kept_failed,
           count(DISTINCT date_trunc('month', order_date)) FILTER ({_USABLE}) AS n_kept_months,
           min(order_date) FILTER ({_USABLE}) AS first_kept_date,
           max(order_date) FILTER ({_USABLE}) AS last_kept_date,
           (SELECT count(DISTINCT customer_id) FROM return_labels) AS n_labelled,
           (SELECT count(DISTINCT customer_id) FROM return_labels WHERE is_returning_customer = 1)
               AS n_returning
    FROM food_orders"""

_ANY_NULL = " OR ".join(
    f"{name} IS NULL" for name in ORDER_COLUMNS if name != "customer_order_rank"
)

ORDER_DICTIONARY_CHECKS = f"""
    WITH flags AS (
        SELECT customer_id,
               is_failed = 1 AND customer_order_rank IS NOT NULL AS failed_with_rank,
               is_failed = 0 AND customer_order_rank IS NULL AS success_without_rank,
               count(customer_order_rank) OVER (PARTITION BY customer_id, customer_order_rank) > 1
                   AS rank_repeated,
               customer_order_rank < max(customer_order_rank) OVER (
                   PARTITION BY customer_id ORDER BY order_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
                   AS rank_out_of_order,
               voucher_amount < 0 OR delivery_fee < 0 OR amount_paid < 0 AS negative_amount,
               NOT {_USABLE} AS before_start,
               {_ANY_NULL} AS missing_value,
               count(*) OVER (PARTITION BY {", ".join(ORDER_COLUMNS)}) > 1 AS repeated_row
        FROM food_orders)
    SELECT rule_name, count(*) FILTER (broken) AS n_rows,
           count(DISTINCT customer_id) FILTER (broken) AS n_customers
    FROM flags UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (customer_id))))
    GROUP BY rule_name"""

ORDER_PREVIEW = f"""
    SELECT row_number() OVER (
               ORDER BY order_date, order_hour, {", ".join(ORDER_COLUMNS)})::INTEGER AS row_no, *
    FROM food_orders QUALIFY row_no <= 5"""

LABEL_PREVIEW = """
    SELECT row_number() OVER (ORDER BY customer_id, is_returning_customer)::INTEGER AS row_no, *
    FROM return_labels QUALIFY row_no <= 5"""

ORDERS_PER_CUSTOMER = """
    SELECT customer_id, count(*) AS n_orders, rank() OVER (ORDER BY count(*) DESC) AS place
    FROM food_orders GROUP BY customer_id"""

LABELS_PER_CUSTOMER = (
    "SELECT customer_id, count(*) AS n_labels FROM return_labels GROUP BY ALL"
)

ORDER_CALENDAR_COUNTS = f"""
    SELECT dimension, category, count(*) AS n_orders
    FROM (SELECT 'year_month' AS dimension, strftime(order_date, '%Y-%m') AS category
          FROM {LAST_YEAR}
          UNION ALL SELECT 'week_in_month', {WEEK_IN_MONTH} FROM {LAST_YEAR}
          UNION ALL SELECT 'weekday', dayname(order_date) FROM {LAST_YEAR}
          UNION ALL SELECT 'is_failed', is_failed::VARCHAR FROM food_orders WHERE {_USABLE})
    GROUP BY ALL"""

DAILY_ORDER_TREND = (
    "SELECT order_date, count(*) AS n_orders FROM food_orders GROUP BY order_date"
)

FIRST_BUSY_DAYS = (
    f"{DAILY_ORDER_TREND} HAVING count(*) > 1 ORDER BY order_date LIMIT 10"
)

MONTH_CALENDAR = f"""
    SELECT year_month, (rank() OVER (ORDER BY year_month) - 1)::INTEGER AS month_index, n_orders,
           year_month = max(year_month) OVER () AS is_default_anchor
    FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS n_orders
          FROM food_orders WHERE {_USABLE} GROUP BY ALL)"""

DESCRIBE_NUMERIC_COLUMNS = f"""
    SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM {_unpivot_columns(NUMERIC_COLUMNS, "DOUBLE")} GROUP BY column_name"""

DESCRIBE_CATEGORICAL_COLUMNS = f"""
    SELECT column_name, sum(n)::BIGINT AS n_values, count(x) AS n_distinct,
           first(x ORDER BY n DESC, x) AS top_value, nullif(max(n), 0) AS top_count
    FROM (SELECT column_name, x, count(x) AS n
          FROM {_unpivot_columns(CATEGORICAL_COLUMNS, "VARCHAR")} GROUP BY ALL)
    GROUP BY column_name"""

HOUR_AND_RANK_HISTOGRAMS = f"""
    WITH doubled AS (
        SELECT column_name, 2 * x AS x
        FROM {_unpivot_columns(["order_hour", "customer_order_rank"], "BIGINT")} WHERE x IS NOT NULL),
    ranges AS (
        SELECT column_name, if(column_name = 'order_hour', 10, 50) AS bins,
               min(x) - (min(x) = max(x))::INTEGER AS low, greatest(max(x) - min(x), 2) AS width
        FROM doubled GROUP BY column_name),
    slots AS (SELECT *, unnest(generate_series(1, bins))::INTEGER AS bin_no FROM ranges)
    SELECT s.column_name, bin_no, (low + width * (bin_no - 1) / bins) / 2 AS lower_edge,
           (low + width * bin_no / bins) / 2 AS upper_edge, count(x) AS n_orders
    FROM slots s LEFT JOIN doubled d
      ON s.column_name = d.column_name AND (x - low) * bins >= width * (bin_no - 1)
     AND ((x - low) * bins < width * bin_no OR bin_no = bins)
    GROUP BY ALL"""

PAIRWISE_CORRELATION = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
               CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1
                    THEN corr({a}, {b}) END AS correlation
        FROM food_orders WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(NUMERIC_COLUMNS, 2)
)

RESTAURANT_PROFILE = """
    SELECT restaurant_id, median(amount_paid) AS amount_paid_median,
           count(amount_paid) AS amount_paid_count
    FROM food_orders WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id"""

PRICE_VOLUME_FIT = f"""
    SELECT count(*) AS n_restaurants,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
    FROM ({RESTAURANT_PROFILE}) profile(restaurant_id, x, y) WHERE y >= 3"""

LABEL_COVERAGE = """
    SELECT count(o.customer_id) AS n_ordering, count(l.customer_id) AS n_labelled,
           count(*) FILTER (o.customer_id = l.customer_id) AS n_both, count(*) AS n_either,
           100 * n_both / nullif(n_either, 0) AS perc_labeled
    FROM (SELECT DISTINCT customer_id FROM food_orders) o
    FULL JOIN (SELECT DISTINCT customer_id FROM return_labels) l
      ON o.customer_id = l.customer_id"""

LABEL_BALANCE_WEIGHTS = """
    SELECT *, n_customers / sum(n_customers) OVER () AS class_share,
           max(n_customers) OVER () / n_customers AS class_weight
    FROM (SELECT is_returning_customer, count(*) AS n_rows,
                 count(DISTINCT customer_id) AS n_customers,
                 count(DISTINCT customer_id) FILTER (copies > 1) AS n_repeated
          FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM return_labels)
          GROUP BY is_returning_customer)"""
