"""DuckDB SQL for the time window and feature queries."""

from secondbite.functions.dates import WEEKDAYS
from secondbite.schema import AMOUNT_COLUMNS, CHANNELS


def latest_anchor(orders: str) -> str:
    """Return SQL selecting the first day of the latest order's month as ``anchor``."""
    return (
        f"(SELECT date_trunc('month', max(order_date))::DATE AS anchor FROM {orders})"
    )


def windowed(orders: str, anchors: str | None = None) -> str:
    """Return SQL for each anchor's twelve months of orders, with ``anchor``, ``lag``, ``age``."""
    return f"""(
        SELECT o.*, a.anchor,
               date_diff('month', o.order_date, a.anchor) + 1 AS lag,
               date_diff('day', o.order_date, a.anchor + INTERVAL 1 MONTH)::INTEGER AS age
        FROM {orders} o JOIN {anchors or latest_anchor(orders)} a
          ON o.order_date >= a.anchor - INTERVAL 11 MONTH
         AND o.order_date < a.anchor + INTERVAL 1 MONTH)"""


def unpivot_channel_codes(orders: str) -> str:
    """Return SQL that unpivots each order's non-null channel IDs into ``family`` and ``code``."""
    selects = [
        f"SELECT *, '{channel}' AS family, {channel}_id AS code FROM {orders}"
        for channel in CHANNELS
    ]
    return f"(SELECT * FROM ({' UNION ALL '.join(selects)}) WHERE code IS NOT NULL)"


def _share(condition: str, column: str) -> str:
    return f"coalesce(count(*) FILTER ({condition}) / nullif(count({column}), 0), 0)"


_MONTHLY = {
    f"numOfOrders_M_{lag}": f"count(*) FILTER (lag = {lag} AND is_failed = 0)"
    for lag in range(1, 13)
}
_RECENCY = {
    "last_order_in_days_failed": "coalesce(min(age) FILTER (is_failed = 1), 365)",
    "last_order_in_days_succeeded": "coalesce(min(age) FILTER (is_failed = 0), 365)",
}
_SPEND = {
    f"{amount}_{statistic}": sql
    for amount in AMOUNT_COLUMNS
    for statistic, sql in (
        ("sum", f"coalesce(fsum({amount}), 0)"),
        ("median", f"median({amount})"),
    )
}
_LOYALTY = {
    "customer_order_rank": "max(customer_order_rank)",
    "is_failed_sum": "count(*) FILTER (is_failed = 1)",
    "is_succeeded_sum": "count(*) FILTER (is_failed = 0)",
}
_HOURS = {
    f"hour_{hour}": _share(f"order_hour = {hour}", "order_hour") for hour in range(24)
}
_DAYS = {
    f"weekdays_{day}": _share(f"dayname(order_date) = '{day}'", "*") for day in WEEKDAYS
}
_SCALARS = _MONTHLY | _RECENCY | _SPEND | _LOYALTY | _HOURS | _DAYS
_TOP_RESTAURANT = {
    "top_restaurant_perc": "list_max(map_values(histogram(restaurant_id))) / count(restaurant_id)"
}

WEEK_IN_MONTH = """CASE WHEN day(order_date) <= 7 THEN 'W1' WHEN day(order_date) <= 14 THEN 'W2'
    WHEN day(order_date) <= 21 THEN 'W3' ELSE 'W4' END"""
LAST_YEAR = windowed("food_orders")
LABELS = "(SELECT DISTINCT * FROM return_labels)"
MATURED_ANCHORS = """(
    SELECT month::DATE AS anchor
    FROM generate_series(DATE '2016-02-01', DATE '2017-01-01', INTERVAL 1 MONTH) months(month)
    WHERE last_day(month + INTERVAL 6 MONTH) <= (SELECT max(order_date) FROM food_orders))"""


def _group_by_customer(
    columns: dict[str, str], rows: str = LAST_YEAR, keys: str = "customer_id"
) -> str:
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return f"SELECT {keys}, {select_list} FROM {rows} GROUP BY {keys}"


def _feature_ctes(orders: str, anchors: str | None) -> str:
    """Return a WITH clause defining ``scalars`` and ``shares``, grouped by anchor and customer."""
    return f"""
        WITH source AS MATERIALIZED (SELECT * FROM {orders}),
        recent AS MATERIALIZED {windowed("source", anchors)},
        scalars AS ({_group_by_customer(_SCALARS | _TOP_RESTAURANT, "recent", "anchor, customer_id")}),
        uses AS (
            SELECT anchor, customer_id, family, code, count(*) AS n
            FROM {unpivot_channel_codes("recent")} GROUP BY ALL),
        slots AS (
            SELECT anchor, customer_id,
                   unnest((SELECT list(DISTINCT {{'family': family, 'code': code}})
                           FROM {unpivot_channel_codes("source")}), recursive := true)
            FROM scalars),
        shares AS (
            SELECT anchor, customer_id, family, code,
                   coalesce(n / sum(n) OVER (PARTITION BY anchor, customer_id, family), 0)
                       AS order_share
            FROM slots LEFT JOIN uses USING (anchor, customer_id, family, code))"""


def _wide_features(anchors: str | None = None) -> str:
    share_exprs = [
        f"""coalesce(list(order_share ORDER BY code) FILTER (family = '{channel}'), [])
            AS {channel}_shares""" for channel in CHANNELS
    ]
    return f"""{_feature_ctes("food_orders", anchors)}
        SELECT strftime(anchor, '%Y-%m') AS anchor_month, customer_id, {", ".join(_SCALARS)},
               {", ".join(share_exprs)}, top_restaurant_perc
        FROM scalars LEFT JOIN shares USING (anchor, customer_id) GROUP BY ALL"""


def model_inputs(orders: str, anchors: str | None = None) -> str:
    """Return SQL for one ``value`` per anchor, customer and ``feature``, filling nulls with 0."""
    feature_structs = ", ".join(
        f"{{'feature': '{name.replace('_M_', '_M-')}', 'value': coalesce({name}, 0)::DOUBLE}}"
        for name in _SCALARS | _TOP_RESTAURANT
    )
    return f"""({_feature_ctes(orders, anchors)}
        SELECT anchor, customer_id, unnest([{feature_structs}], recursive := true) FROM scalars
        UNION ALL
        SELECT anchor, customer_id, family || '_' || code, order_share FROM shares)"""


ENRICHED_ORDERS = f"""
    SELECT * EXCLUDE (anchor, lag, age), strftime(order_date, '%Y-%m') AS year_month,
           {WEEK_IN_MONTH} AS week_in_month, dayname(order_date) AS weekday,
           1 - is_failed AS is_succeeded, if(is_failed = 1, 'failed', 'succeeded') AS outcome,
           'M-' || lag AS month_lag, age AS age_in_days
    FROM {LAST_YEAR}"""

TRAILING_YEAR_ORDERS = """
    SELECT * FROM food_orders
    WHERE order_date >= (SELECT max(order_date) - INTERVAL 11 MONTH FROM food_orders)"""

DERIVE_ORDER_RANK = """
    SELECT customer_id, order_date, order_hour, is_failed, customer_order_rank,
           CASE WHEN is_failed = 0 THEN row_number() OVER (
               PARTITION BY customer_id, is_failed
               ORDER BY order_date, order_hour NULLS LAST, customer_order_rank NULLS LAST)
           END AS derived_rank
    FROM food_orders"""

LATEST_ORDER_PER_OUTCOME = f"""
    SELECT customer_id, if(is_failed = 1, 'failed', 'succeeded') AS outcome,
           order_date, order_hour, restaurant_id, amount_paid
    FROM {LAST_YEAR}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, is_failed
        ORDER BY order_date DESC, order_hour DESC NULLS LAST, restaurant_id DESC NULLS LAST,
                 amount_paid DESC NULLS LAST) = 1"""

FEATURE_VOCABULARY = f"""
    SELECT family || '_' || code AS feature, family, code
    FROM (SELECT family, code FROM {unpivot_channel_codes("food_orders")}
          UNION
          SELECT 'hour', order_hour::VARCHAR FROM food_orders WHERE order_hour IS NOT NULL)"""

CUSTOMER_FEATURES = f"SELECT * EXCLUDE (anchor_month) FROM ({_wide_features()})"

MONTHLY_ORDER_FREQUENCY = _group_by_customer(_MONTHLY)

WEEKLY_ORDER_FREQUENCY = _group_by_customer(
    {
        f"numOfOrders_M_{lag}_{week}": (
            f"count(*) FILTER (is_failed = 0 AND lag = {lag} AND {WEEK_IN_MONTH} = '{week}')"
        )
        for lag in (1, 2, 3)
        for week in ("W1", "W2", "W3", "W4")
    }
)

ORDER_RECENCY = _group_by_customer(_RECENCY)

CUSTOMER_SPEND = _group_by_customer(_SPEND)

CUSTOMER_LOYALTY = _group_by_customer(_LOYALTY)

HOUR_SHARES = _group_by_customer(_HOURS)

WEEKDAY_SHARES = _group_by_customer(_DAYS)

TOP_RESTAURANT_SHARE = _group_by_customer(_TOP_RESTAURANT)

PAYMENT_PLATFORM_TRANSMISSION_SHARES = f"""{_feature_ctes("food_orders", None)}
    SELECT customer_id, family, code, order_share FROM shares"""

CUSTOMER_RESTAURANT_SHARES = f"""
    SELECT customer_id, restaurant_id, count(*) AS n_orders,
           count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS order_share
    FROM {LAST_YEAR} WHERE restaurant_id IS NOT NULL GROUP BY customer_id, restaurant_id"""

ROLLING_FEATURE_SNAPSHOTS = _wide_features(MATURED_ANCHORS)

FEATURE_CHECKPOINT_RESUME = (
    f"SELECT * FROM ({CUSTOMER_FEATURES}) JOIN {LABELS} USING (customer_id)"
)

LABELLED_TRAINING_MATRIX = f"""
    SELECT customer_id, is_returning_customer,
           [{", ".join(f"coalesce({name}, 0)::DOUBLE" for name in _SCALARS)}]
           || payment_shares || platform_shares || transmission_shares
           || [coalesce(top_restaurant_perc, 0)] AS features
    FROM ({FEATURE_CHECKPOINT_RESUME})"""

MIN_MAX_SCALED_FEATURES = f"""
    WITH cells AS (
        SELECT customer_id, unnest(features) AS x, generate_subscripts(features, 1) AS slot
        FROM ({LABELLED_TRAINING_MATRIX})),
    ranges AS (SELECT slot, min(x) AS low, max(x) AS high FROM cells GROUP BY slot)
    SELECT customer_id, list(if(high = low, 0, (x - low) / (high - low)) ORDER BY slot) AS scaled
    FROM cells JOIN ranges USING (slot) GROUP BY customer_id"""

FEATURE_LABEL_CORRELATION = f"""
    SELECT feature,
           avg(value) FILTER (is_returning_customer = 1) AS mean_returning,
           avg(value) FILTER (is_returning_customer = 0) AS mean_lost,
           CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT is_returning_customer) > 1
                THEN corr(value, is_returning_customer) END AS correlation
    FROM {model_inputs("food_orders")} JOIN {LABELS} USING (customer_id) GROUP BY feature"""

_YEAR_APART = f"""(
    SELECT unnest([anchor, (anchor - INTERVAL 12 MONTH)::DATE]) AS anchor
    FROM {latest_anchor("food_orders")})"""

YEAR_OVER_YEAR_FEATURE_DRIFT = f"""
    SELECT feature,
           avg(value) FILTER (NOT is_now) AS mean_before, avg(value) FILTER (is_now) AS mean_now,
           median(value) FILTER (NOT is_now) AS median_before,
           median(value) FILTER (is_now) AS median_now,
           stddev_pop(value) FILTER (NOT is_now) AS std_before,
           stddev_pop(value) FILTER (is_now) AS std_now
    FROM (SELECT *, anchor = {latest_anchor("food_orders")} AS is_now
          FROM {model_inputs("food_orders", _YEAR_APART)})
    GROUP BY feature"""
