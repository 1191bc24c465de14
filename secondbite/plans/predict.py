"""The predict command: score delivered order files with a saved model and write the results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from secondbite.functions.months import Month
from secondbite.ml.model import Model
from secondbite.ml.scoring import blend_scores, prediction_columns, score_orders
from secondbite.operators.windows import latest_month
from secondbite.plans.ingest import ingest_orders
from secondbite.schema import PREDICTIONS
from secondbite.sources.csv_files import read_csv, write_csv
from secondbite.sources.inputs import read_delivery
from secondbite.sources.model_store import load_model, load_models
from secondbite.sources.stored import read_ingested_orders, read_quarantined_orders
from secondbite.sources.versions import current_folder, new_version

log = logging.getLogger(__name__)


def predict(
    spark: SparkSession,
    orders_path: str,
    model_path: str,
    result_path: str,
    model_month: Month | None = None,
    recent_weight: float | None = None,
) -> str:
    """Score the customers in a delivery and return the folder of CSV files.

    Uses the model for ``model_month``, or the latest. If ``recent_weight`` is set, that model's
    probability gets this weight, and the remaining weight goes to the model from a year before the
    window's last month, if one exists.

    The output replaces that of any previous run. Input lines are stored alongside it, with rejected
    ones quarantined. The window ends with the month of the latest accepted order.
    """
    if recent_weight is not None and not 0 <= recent_weight <= 1:
        raise ValueError("the weight of the recent model must be from 0 to 1")
    model = load_model(spark, model_path, model_month)
    with new_version(spark, result_path) as version:
        ingest_orders(read_delivery(spark, orders_path), f"{version.folder}/input")
        orders = read_ingested_orders(spark, f"{version.folder}/input")
        if recent_weight is not None:
            seasonal = _load_seasonal_model(orders, model_path)
            scored = blend_scores(orders, model, seasonal, recent_weight).select(
                PREDICTIONS.names
            )
        else:
            scored = score_orders(orders, model).select(
                "customer_id", *prediction_columns()
            )
        folder = f"{version.folder}/predictions"
        write_csv(scored, folder)
    return folder


def read_predictions(spark: SparkSession, result_path: str) -> DataFrame:
    """Read each customer's predicted class and probability from the latest run."""
    folder = current_folder(spark, result_path)
    return read_csv(spark, f"{folder}/predictions", PREDICTIONS)


def read_rejected_lines(spark: SparkSession, result_path: str) -> DataFrame:
    """Read the lines quarantined by the latest run, with their rejection reasons."""
    return read_quarantined_orders(spark, f"{current_folder(spark, result_path)}/input")


def _load_seasonal_model(orders: DataFrame, model_path: str) -> Model | None:
    month = latest_month(orders) - 12
    models = load_models(orders.sparkSession, model_path, [month])
    if not models:
        log.warning("there is no model of %s to blend with", month)
    return next(iter(models), None)
