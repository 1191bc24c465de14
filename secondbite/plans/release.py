"""Release pipeline: ingest delivered files, train and save a model, and run the release gate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from secondbite.cluster import run_concurrently
from secondbite.ml.boosting import Boosting
from secondbite.operators.matrix import build_aligned_features
from secondbite.plans.acceptance import gate
from secondbite.plans.holdout import read_holdout
from secondbite.plans.ingest import ingest_labels, ingest_orders
from secondbite.plans.train import FULL_RUN, train
from secondbite.schema import LABEL
from secondbite.sources.model_store import load_latest_model
from secondbite.sources.versions import new_version


def release(
    order_lines: DataFrame,
    label_lines: DataFrame,
    path: str,
    settings: Boosting = FULL_RUN,
) -> DataFrame:
    """Ingest, train, export the holdout set and validate the saved model on that export only.

    Creates a new version of ``path`` with the folders ``orders``, ``labels``, ``model``,
    ``holdout`` and ``gate``. Returns every labelled customer with the gate's outcome, plus
    ``probability`` for held-out customers. A failed gate is reported, not raised.
    """
    spark = order_lines.sparkSession
    with new_version(spark, path) as version:
        orders_path, labels_path, model_path, holdout_path, report_path = (
            f"{version.folder}/{name}"
            for name in ("orders", "labels", "model", "holdout", "gate")
        )
        run_concurrently(
            spark,
            lambda: ingest_orders(order_lines, orders_path),
            lambda: ingest_labels(label_lines, labels_path),
        )
        customers = train(
            spark, orders_path, labels_path, model_path, holdout_path, settings
        )

        model = load_latest_model(spark, model_path)
        test_orders, test_labels = read_holdout(spark, holdout_path)
        result = gate(
            build_aligned_features(test_orders, model.features),
            test_labels,
            model,
            report_path,
        )

    outcome = result.summary.select(struct("log_loss", "accuracy", "passed")).scalar()
    splits = customers.select("customer_id", LABEL, "n_orders", "held_out")
    scored = splits.join(
        result.scored.select("customer_id", "probability"), "customer_id", "left"
    )
    return scored.withColumn("outcome", outcome).select(*scored.columns, "outcome.*")
