"""Monthly scoring job that upserts new scores into the stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from secondbite.functions.months import Month
from secondbite.ml.model import Model
from secondbite.ml.scoring import prediction_columns, score_orders
from secondbite.schema import LABEL, PREDICTED_PROBABILITY
from secondbite.sources.keyed_table import KeyedTable


def prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each customer's latest score, by anchor month and then by run."""
    recency = struct("anchor_month", "version")
    return KeyedTable(
        spark,
        path,
        schema="customer_id string, anchor_month string, "
        f"{LABEL} int, {PREDICTED_PROBABILITY} double",
        key="customer_id",
        merge={
            name: max_by(name, recency)
            for name in ("anchor_month", LABEL, PREDICTED_PROBABILITY)
        },
    )


def rescore_month(orders: DataFrame, model: Model, anchor: Month, path: str) -> None:
    """Score the window that ends with ``anchor`` and upsert the scores by customer.

    Customers no longer in the window keep their last score. Months can be rerun or backfilled in
    any order, as a score never overwrites one from a later anchor.
    """
    scores = score_orders(orders, model, anchor).select(
        "customer_id", lit(str(anchor)).alias("anchor_month"), *prediction_columns()
    )
    prediction_table(orders.sparkSession, path).upsert(scores, label=str(anchor))
