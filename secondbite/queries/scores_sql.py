"""DuckDB SQL equivalents of the scoring and model evaluation queries."""

from secondbite.queries.features_sql import (
    CUSTOMER_LOYALTY,
    LABELS,
    TOP_RESTAURANT_SHARE,
    unpivot_channel_codes,
    model_inputs,
    windowed,
)
from secondbite.queries.files_sql import INGEST_LABEL_FILES, INGEST_ORDER_FILES

IS_LATEST = "model_month = (SELECT max(model_month) FROM saved_models)"

LISTED_FEATURES = f"""(
    SELECT unnest(features) AS feature, generate_subscripts(features, 1) AS slot
    FROM saved_models WHERE {IS_LATEST})"""

SPLITS = """(
    SELECT model_month, round_no, unnest(splits, recursive := true),
           1 << (generate_subscripts(splits, 1) - 1) AS level_bit
    FROM model_trees)"""

MESSAGES = "(SELECT DISTINCT * FROM order_feed)"

HISTORY_AND_FEED = f"""(
    SELECT * FROM food_orders UNION ALL SELECT * EXCLUDE (message_id, sent_at) FROM {MESSAGES})"""


def leaf_assignments(inputs: str, model_filter: str = IS_LATEST) -> str:
    """Build a subquery of the ``leaf`` and ``leaf_value`` per tree and customer in ``inputs``."""
    return f"""(
        WITH inputs AS MATERIALIZED (SELECT * FROM {inputs}),
        visits AS (
            SELECT anchor, customer_id,
                   unnest((SELECT list({{'model_month': model_month, 'round_no': round_no}})
                           FROM model_trees WHERE {model_filter}), recursive := true)
            FROM (SELECT DISTINCT anchor, customer_id FROM inputs)),
        reached AS (
            SELECT anchor, customer_id, model_month, round_no,
                   sum(if(coalesce(value, 0) > border, level_bit, 0))::BIGINT AS leaf
            FROM visits LEFT JOIN {SPLITS} USING (model_month, round_no)
            LEFT JOIN inputs USING (anchor, customer_id, feature) GROUP BY ALL)
        SELECT * FROM reached JOIN (
            SELECT model_month, round_no, generate_subscripts(leaf_values, 1) - 1 AS leaf,
                   unnest(leaf_values) AS leaf_value
            FROM model_trees) USING (model_month, round_no, leaf))"""


def scores(inputs: str, model_filter: str = IS_LATEST) -> str:
    """Build a subquery of scores per anchor, customer and model.

    It returns the log-odds ``z``, the probability ``p`` and the ``predicted`` class.
    """
    return f"""(
        SELECT anchor, customer_id, model_month, bias + sum(leaf_value) AS z,
               1 / (1 + exp(-z)) AS p, (z > 0)::INTEGER AS predicted
        FROM {leaf_assignments(inputs, model_filter)} JOIN saved_models USING (model_month)
        GROUP BY anchor, customer_id, model_month, bias)"""


PREDICTION = "predicted AS is_returning_customer, p AS is_returning_customer_probs"
BATCH_INPUTS = model_inputs("scoring_orders")

LISTED_BATCH_INPUTS = f"""(
    WITH inputs AS MATERIALIZED (SELECT * FROM {BATCH_INPUTS})
    SELECT customer_id, feature, slot, coalesce(value, 0) AS value
    FROM (SELECT customer_id,
                 unnest((SELECT list(listed) FROM {LISTED_FEATURES} listed), recursive := true)
          FROM (SELECT DISTINCT customer_id FROM inputs))
    LEFT JOIN inputs USING (customer_id, feature))"""

_HISTORY_INPUTS = model_inputs("food_orders")
_LABELLED_SCORES = (
    f"(SELECT * FROM {scores(_HISTORY_INPUTS)} JOIN {LABELS} USING (customer_id))"
)
_CLIPPED = "least(greatest(p, 1e-15), 1 - 1e-15)"
_LOG_LOSS = f"""avg(-ln(CASE is_returning_customer WHEN 1 THEN {_CLIPPED}
    WHEN 0 THEN 1 - {_CLIPPED} END)) AS log_loss"""
_ACCURACY = "avg((predicted = is_returning_customer)::INTEGER) AS accuracy"
_RATES = """count(*) AS n_customers, avg(is_returning_customer) AS return_rate,
    avg(p) AS mean_probability"""

ALIGNED_SCORING_FEATURES = f"""
    SELECT customer_id, list(value ORDER BY slot) AS features
    FROM {LISTED_BATCH_INPUTS} GROUP BY customer_id"""

FEATURE_LIST_MISMATCH = f"""
    SELECT feature,
           CASE WHEN slot IS NULL THEN 'dropped' WHEN count(customer_id) = 0 THEN 'padded'
                ELSE 'matched' END AS status,
           count(customer_id) AS n_orders, count(DISTINCT customer_id) AS n_customers
    FROM (SELECT family || '_' || code AS feature, customer_id
          FROM {unpivot_channel_codes(windowed("scoring_orders"))})
    FULL JOIN {LISTED_FEATURES} USING (feature)
    WHERE regexp_matches(feature, '^(payment|platform|transmission)_') GROUP BY feature, slot"""

SCORE_NEW_CUSTOMERS = (
    f"SELECT customer_id, z AS log_odds, {PREDICTION} FROM {scores(BATCH_INPUTS)}"
)

_DELIVERY_SCORES = scores(model_inputs(f"({INGEST_ORDER_FILES})"))

PREDICT_FROM_ORDER_FILES = f"SELECT customer_id, {PREDICTION} FROM {_DELIVERY_SCORES}"

MODEL_ACCEPTANCE_CHECK = f"""
    SELECT *, coalesce(log_loss < 0.5 AND accuracy > 0.7, false) AS passed
    FROM (SELECT (SELECT max(model_month) FROM saved_models) AS model_month,
                 (SELECT count(*)::INTEGER FROM {LISTED_FEATURES}) AS n_features,
                 count(*) AS n_scored, count(is_returning_customer) AS n_labelled,
                 {_ACCURACY}, {_LOG_LOSS}
          FROM {_DELIVERY_SCORES} LEFT JOIN ({INGEST_LABEL_FILES}) USING (customer_id))"""

_IS_SEASONAL = """model_month = (
    SELECT strftime(strptime(max(model_month), '%Y-%m') - INTERVAL 12 MONTH, '%Y-%m')
    FROM saved_models)"""

BLEND_RECENT_AND_SEASONAL = f"""
    SELECT customer_id, recent AS recent_probability, seasonal AS seasonal_probability,
           (blend > 0.5)::INTEGER AS is_returning_customer, blend AS is_returning_customer_probs
    FROM (SELECT customer_id, max(p) FILTER (is_latest) AS recent,
                 max(p) FILTER (NOT is_latest) AS seasonal,
                 coalesce(0.75 * recent + 0.25 * seasonal, recent) AS blend
          FROM (SELECT *, {IS_LATEST} AS is_latest
                FROM {scores(_HISTORY_INPUTS, f"{IS_LATEST} OR {_IS_SEASONAL}")})
          GROUP BY customer_id)"""

_RESCORED = "(SELECT unnest([DATE '2017-02-01', DATE '2017-03-01', DATE '2017-04-01']) AS anchor)"

MONTHLY_RESCORE_UPSERT = f"""
    SELECT customer_id, strftime(anchor, '%Y-%m') AS anchor_month, {PREDICTION}
    FROM {scores(model_inputs(HISTORY_AND_FEED, _RESCORED))}
    QUALIFY anchor = max(anchor) OVER (PARTITION BY customer_id)"""

SAVED_MODEL_BACKTEST = f"""
    SELECT model_month, count(customer_id) AS n_customers, {_ACCURACY}, {_LOG_LOSS}
    FROM saved_models LEFT JOIN (
        SELECT * FROM {scores(_HISTORY_INPUTS, "true")} JOIN {LABELS} USING (customer_id)
    ) USING (model_month)
    GROUP BY model_month"""

CONFUSION_MATRIX = f"""
    SELECT actual, cells.predicted, count(customer_id) AS n_customers
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
    LEFT JOIN {_LABELLED_SCORES} s
      ON actual = is_returning_customer AND cells.predicted = s.predicted
    GROUP BY ALL"""

SCORE_QUALITY_BY_SEGMENT = f"""
    SELECT CASE is_succeeded_sum WHEN 0 THEN 'failed_only' WHEN 1 THEN 'once' ELSE 'repeat' END
               AS segment, {_RATES}, {_ACCURACY}, {_LOG_LOSS}
    FROM {_LABELLED_SCORES} JOIN ({CUSTOMER_LOYALTY}) USING (customer_id) GROUP BY ALL"""

PRECISION_RECALL_CURVE = f"""
    SELECT *, true_positives / n_selected AS "precision",
           true_positives / nullif(max(true_positives) OVER (), 0) AS recall
    FROM (SELECT DISTINCT threshold_ppm, count(*) OVER above AS n_selected,
                 (sum(is_returning_customer) OVER above)::BIGINT AS true_positives
          FROM (SELECT *, floor(p * 1000000)::INTEGER AS threshold_ppm FROM {_LABELLED_SCORES})
          WINDOW above AS (ORDER BY threshold_ppm DESC))"""

FEATURE_RESPONSE = f"""
    WITH cuts AS (
        SELECT DISTINCT border FROM {SPLITS}
        WHERE {IS_LATEST} AND feature = 'top_restaurant_perc'),
    binned AS (
        SELECT (SELECT count(*)::INTEGER FROM cuts WHERE x > border) AS bin_no,
               (SELECT max(border) FROM cuts WHERE x > border) AS lower_border,
               (SELECT min(border) FROM cuts WHERE x <= border) AS upper_border,
               is_returning_customer, p
        FROM {_LABELLED_SCORES} JOIN (
            SELECT customer_id, coalesce(top_restaurant_perc, 0) AS x FROM ({TOP_RESTAURANT_SHARE})
        ) USING (customer_id))
    SELECT bin_no, lower_border, upper_border, {_RATES} FROM binned GROUP BY ALL"""

EARLY_STOPPING_CURVE = f"""
    WITH staged AS (
        SELECT round_no, is_returning_customer,
               1 / (1 + exp(-bias - sum(leaf_value) OVER (
                   PARTITION BY customer_id ORDER BY round_no))) AS p
        FROM {leaf_assignments(_HISTORY_INPUTS)} JOIN saved_models USING (model_month)
        JOIN {LABELS} USING (customer_id)),
    losses AS MATERIALIZED (SELECT round_no, {_LOG_LOSS} FROM staged GROUP BY round_no),
    curve AS (
        SELECT *, (SELECT first(round_no ORDER BY round(log_loss, 12), round_no)
                   FROM losses WHERE round_no <= own.round_no) AS best_round
        FROM losses own)
    SELECT *, round_no IS NOT DISTINCT FROM (
        SELECT min(round_no) FROM curve WHERE round_no - best_round >= 100) AS stops_here
    FROM curve"""
