"""DuckDB SQL for the label and return-rate queries."""

from secondbite.queries.features_sql import (
    CUSTOMER_LOYALTY,
    LABELS,
    LAST_YEAR,
    MATURED_ANCHORS,
    TRAILING_YEAR_ORDERS,
    unpivot_channel_codes,
    windowed,
)

_RATES = """count(*) AS n_customers, sum(is_returning_customer)::BIGINT AS n_returning,
    avg(is_returning_customer) AS return_rate"""

ACTIVE_CUSTOMER_LABELS = f"""
    SELECT * FROM {LABELS} SEMI JOIN ({TRAILING_YEAR_ORDERS}) USING (customer_id)"""

FORWARD_RETURN_LABELS = f"""
    SELECT strftime(anchor, '%Y-%m') AS anchor_month, customer_id,
           EXISTS (SELECT 1 FROM food_orders later
                   WHERE later.customer_id = active.customer_id
                     AND date_diff('month', anchor, later.order_date) BETWEEN 1 AND 6)::INTEGER
               AS is_returning_customer
    FROM (SELECT DISTINCT anchor, customer_id
          FROM {windowed("food_orders", MATURED_ANCHORS)}) active"""

RETURN_RATE_BY_ORDER_RANK = f"""
    SELECT coalesce(customer_order_rank, 0) AS highest_rank, {_RATES}
    FROM ({CUSTOMER_LOYALTY}) JOIN {LABELS} USING (customer_id) GROUP BY ALL"""

RETURN_RATE_BY_CHANNEL = f"""
    SELECT family, code, {_RATES}
    FROM (SELECT DISTINCT customer_id, family, code FROM {unpivot_channel_codes(LAST_YEAR)})
    JOIN {LABELS} USING (customer_id) GROUP BY ALL"""
