"""Release gate that validates a saved model and its pipeline against delivered test files."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, isnotnull, lit, size

from secondbite.cluster import (
    checkpoint,
    run_concurrently,
    make_scratch_path,
    create_small_dataframe,
)
from secondbite.ml.boosting import Boosting, fit_boosted
from secondbite.ml.model import Model
from secondbite.ml.scoring import score
from secondbite.operators import deliveries
from secondbite.operators.matrix import (
    FeatureMatrix,
    build_aligned_features,
    feature_names,
)
from secondbite.operators.metrics import accuracy, log_loss
from secondbite.operators.splits import class_sizes
from secondbite.operators.vocabulary import Vocabulary
from secondbite.plans.ingest import ingest_orders
from secondbite.schema import LABEL
from secondbite.sources.stored import read_ingested_orders
from secondbite.sources.versions import write_report

log = logging.getLogger(__name__)

MAX_LOG_LOSS = 0.5
MIN_ACCURACY = 0.7

# Minimal settings for the training smoke test; the resulting model is discarded.
_TRIAL_RUN = Boosting(rounds=2, rate=0.4, depth=2)


@dataclass(frozen=True)
class AcceptanceResult:
    """Gate results. ``summary`` is one row of metrics, with ``passed`` set if both limits hold."""

    summary: DataFrame
    features_align: bool
    training_works: bool
    scored: DataFrame

    def checks(self) -> dict[str, bool]:
        """Return the outcome of each check. A model may be released if all pass."""
        return {
            "features_align": self.features_align,
            "training_works": self.training_works,
            "quality_suffices": self.summary.first().passed,
        }


def check_acceptance(
    order_lines: DataFrame, label_lines: DataFrame, model: Model, report_path: str = ""
) -> AcceptanceResult:
    """Check feature building, training and scoring on the files. Failures are reported, not raised.

    The report contains the ``summary`` and the outcome of all three ``checks``.
    """
    features, labels = run_concurrently(
        order_lines.sparkSession,
        lambda: _features_from_lines(order_lines, model),
        lambda: _labels_from_lines(label_lines),
    )
    return gate(features, labels, model, report_path)


def gate(
    features: DataFrame, labels: DataFrame, model: Model, report_path: str = ""
) -> AcceptanceResult:
    """Run the acceptance checks on model-aligned features with at most one label per customer."""
    customers = checkpoint(features.join(labels, "customer_id", "left"))
    labelled = FeatureMatrix(
        customers.filter(isnotnull(LABEL)), model.features, model.month
    )

    passed = (col("log_loss") < MAX_LOG_LOSS) & (col("accuracy") > MIN_ACCURACY)
    scored = score(customers, model)
    summary = scored.agg(
        lit(str(model.month)).alias("model_month"),
        lit(len(model.features)).alias("n_features"),
        count("*").alias("n_scored"),
        count(LABEL).alias("n_labelled"),
        accuracy(),
        log_loss(),
    )
    result = AcceptanceResult(
        summary=checkpoint(summary.withColumn("passed", coalesce(passed, lit(False)))),
        features_align=_features_align(customers, model),
        training_works=_passes_training_smoke_test(labelled),
        scored=scored,
    )
    if report_path:
        spark = features.sparkSession
        checks = create_small_dataframe(
            spark, result.checks().items(), "check_name string, passed boolean"
        )
        write_report(spark, report_path, {"summary": result.summary, "checks": checks})
    return result


def _features_from_lines(lines: DataFrame, model: Model) -> DataFrame:
    scratch_path = make_scratch_path(lines.sparkSession, "acceptance-orders")
    ingest_orders(lines, scratch_path)
    return build_aligned_features(
        read_ingested_orders(lines.sparkSession, scratch_path), model.features
    )


def _labels_from_lines(lines: DataFrame) -> DataFrame:
    labels, _ = deliveries.reconcile_labels(
        deliveries.validate_lines(lines, deliveries.LABEL_FILES)
    )
    return labels.select("customer_id", LABEL)


def _features_align(aligned: DataFrame, model: Model) -> bool:
    """Check that every feature the model expects is built and has only finite values."""
    unknown = set(model.features) - set(
        feature_names(Vocabulary.of_features(model.features))
    )
    if unknown:
        log.warning("the model lists inputs that are never built: %s", sorted(unknown))
        return False
    n_finite = size(F.filter("features", lambda value: F.abs(value) < math.inf))
    return aligned.filter(n_finite != len(model.features)).isEmpty()


def _passes_training_smoke_test(labelled: FeatureMatrix) -> bool:
    """Check that training yields valid probabilities and log loss no worse than a 0.5 baseline."""
    if len(class_sizes(labelled.rows)) < 2:
        log.warning(
            "the test files lack a class, so no classifier can be trained on them"
        )
        return False
    scored = score(labelled.rows, fit_boosted(labelled, _TRIAL_RUN))
    is_probability = coalesce(col("probability").between(0, 1), lit(False))
    all_valid, loss = scored.agg(bool_and(is_probability), log_loss()).first()
    return all_valid and loss < math.log(2) + 1e-9
