"""Batch DuckDB SQL queries that reproduce the final tables of the streaming queries."""

from secondbite.queries.features_sql import model_inputs, windowed
from secondbite.queries.scores_sql import HISTORY_AND_FEED, MESSAGES, PREDICTION, scores

STREAM_ORDER_INGEST = (
    f"SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM {MESSAGES}"
)

STREAM_DAILY_ORDER_TREND = f"""
    SELECT order_date, count(*) AS n_orders, count(*) FILTER (is_failed = 1) AS n_failed
    FROM {MESSAGES} GROUP BY order_date"""

STREAM_CUSTOMER_ACTIVITY = f"""
    SELECT customer_id, count(*) FILTER (is_failed = 1) AS is_failed_sum,
           count(*) FILTER (is_failed = 0) AS is_succeeded_sum,
           max(order_date) FILTER (is_failed = 1) AS last_failed_date,
           max(order_date) FILTER (is_failed = 0) AS last_succeeded_date,
           max(customer_order_rank) AS customer_order_rank,
           coalesce(fsum(amount_paid), 0) AS amount_paid_sum
    FROM {HISTORY_AND_FEED} GROUP BY customer_id"""

STREAM_RETURN_LABELS = """
    SELECT customer_id, (count(order_date) > 0)::INTEGER AS has_returned,
           min(order_date) AS first_return_date
    FROM (SELECT DISTINCT customer_id FROM food_orders
          WHERE order_date BETWEEN DATE '2016-03-01' AND DATE '2017-02-28')
    LEFT JOIN (SELECT * FROM order_feed
               WHERE order_date BETWEEN DATE '2017-03-01' AND DATE '2017-08-31') USING (customer_id)
    GROUP BY customer_id"""

_ANCHOR = "(SELECT DATE '2017-04-01' AS anchor)"

STREAM_CUSTOMER_SCORES = f"""
    SELECT customer_id, n_orders, {PREDICTION}
    FROM {scores(model_inputs(HISTORY_AND_FEED, _ANCHOR))}
    JOIN (SELECT customer_id, count(*) AS n_orders
          FROM {windowed(HISTORY_AND_FEED, _ANCHOR)} GROUP BY customer_id) USING (customer_id)
    SEMI JOIN {windowed("order_feed", _ANCHOR)} USING (customer_id)"""
