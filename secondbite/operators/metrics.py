"""Evaluation metrics for scored rows with a label, a ``probability`` and a ``predicted`` class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from secondbite.cluster import checkpoint
from secondbite.functions.probabilities import cross_entropy
from secondbite.operators.ranking import running_totals
from secondbite.schema import LABEL

_PARTS_PER_MILLION = 1_000_000
_THRESHOLDS_PER_SLICE = 10_000


def accuracy() -> Column:
    """Return the ``accuracy`` aggregate: the fraction of labelled rows classified correctly."""
    return avg((col(LABEL) == col("predicted")).cast("int")).alias("accuracy")


def log_loss() -> Column:
    """Return the ``log_loss`` aggregate: the mean cross-entropy of the labelled rows."""
    return avg(cross_entropy(col(LABEL), col("probability"))).alias("log_loss")


def _confusion_count(actual: int, predicted: int) -> Column:
    return count_if((col(LABEL) == actual) & (col("predicted") == predicted))


def evaluate_predictions(
    scored: DataFrame, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute size, observed and predicted return rate, TP, TN, accuracy and log loss per group."""
    return scored.groupBy(*group_by).agg(
        count("*").alias("n_customers"),
        count_if(col(LABEL) == 1).alias("n_returning"),
        avg(LABEL).alias("return_rate"),
        avg("probability").alias("mean_probability"),
        _confusion_count(1, 1).alias("true_positives"),
        _confusion_count(0, 0).alias("true_negatives"),
        accuracy(),
        log_loss(),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count customers by actual and predicted class, returning all four cells even if empty."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            _confusion_count(actual, predicted).alias("n_customers"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return scored.agg(array(*cells).alias("cells")).select(inline("cells"))


def precision_recall(scored: DataFrame) -> DataFrame:
    """Compute the precision-recall curve, with inclusive score thresholds in parts per million."""
    threshold = floor(col("probability") * _PARTS_PER_MILLION).cast("int")
    threshold_counts = checkpoint(
        scored.groupBy(threshold.alias("threshold_ppm")).agg(
            count("*").alias("customers"), F.sum(LABEL).alias("returning")
        )
    )
    cumulative_counts = running_totals(
        threshold_counts,
        groups=[],
        order=[desc("threshold_ppm")],
        weights={"n_selected": col("customers"), "true_positives": col("returning")},
        slices=-floor(col("threshold_ppm") / _THRESHOLDS_PER_SLICE),
    )
    return cumulative_counts.select(
        "threshold_ppm",
        "n_selected",
        "true_positives",
        (col("true_positives") / col("n_selected")).alias("precision"),
        try_divide("true_positives", "true_positives_total").alias("recall"),
    )


def loyalty_segment() -> Column:
    """Return the ``segment`` column of a feature table: ``failed_only``, ``once`` or ``repeat``."""
    successes = col("is_succeeded_sum")
    segment = (
        when(successes == 0, "failed_only")
        .when(successes == 1, "once")
        .otherwise("repeat")
    )
    return segment.alias("segment")


def feature_response(
    scored: DataFrame, feature: Column, bin_edges: Sequence[float]
) -> DataFrame:
    """Compute observed and predicted return rates per feature bin; ``bin_edges`` must ascend."""
    edges_array = lit(list(bin_edges)).cast("array<double>")
    bin_no = size(F.filter(edges_array, lambda edge: zeroifnull(feature) > edge)).alias(
        "bin_no"
    )
    return evaluate_predictions(scored.select("*", bin_no), ["bin_no"]).select(
        "bin_no",
        get(edges_array, col("bin_no") - 1).alias("lower_border"),
        get(edges_array, col("bin_no")).alias("upper_border"),
        "n_customers",
        "return_rate",
        "mean_probability",
    )
