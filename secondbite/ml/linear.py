"""A logistic regression baseline with interpretable, comparable weights."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondbite.cluster import collect_bounded, create_small_dataframe
from secondbite.ml import kernels
from secondbite.operators.feature_stats import feature_ranges
from secondbite.operators.matrix import FeatureMatrix
from secondbite.operators.splits import class_sizes
from secondbite.schema import LABEL

_MAX_ITERATIONS = 1000
# The fit converges when a step's predicted decrease is below this fraction of the objective.
_TOLERANCE = 1e-8


def fit_linear(matrix: FeatureMatrix, penalty: float = 1.0) -> DataFrame:
    """Fit an L2-regularised logistic regression on standardised features.

    Returns one row per ``term``: each feature with its mean and standard deviation, plus the
    intercept. The weights minimise the summed log loss plus ``penalty`` times half their squared L2
    norm; the intercept is not penalised. Weights are null if only one class is present, since no
    minimum exists in that case. The matrix is scanned several times.
    """
    stats = collect_bounded(feature_ranges(matrix), len(matrix.names), "features")
    stats_by_feature = {row.feature: row for row in stats}
    means = [stats_by_feature[name].mean_value for name in matrix.names]
    stddevs = [stats_by_feature[name].std_value for name in matrix.names]

    weights = [None] * (len(matrix.names) + 1)
    class_counts = class_sizes(matrix.rows)
    if len(class_counts) == 2:
        if class_counts.keys() != {0, 1} or not np.isfinite([means, stddevs]).all():
            raise ValueError("labels must be 0 or 1, and features finite")
        initial_weights = np.r_[
            np.zeros(len(means)), np.log(class_counts[1] / class_counts[0])
        ]
        weights = _minimise_log_loss(
            matrix.rows, np.array(means), np.array(stddevs), penalty, initial_weights
        )

    return create_small_dataframe(
        matrix.rows.sparkSession,
        zip([*matrix.names, "intercept"], [*means, None], [*stddevs, None], weights),
        "term string, mean_value double, std_value double, weight double",
    )


def _minimise_log_loss(
    df: DataFrame,
    means: np.ndarray,
    stddevs: np.ndarray,
    penalty: float,
    weights: np.ndarray,
) -> list[float]:
    """Run Newton's method from ``weights``. It takes so few passes that ``df`` needs no caching."""
    penalties = np.r_[np.full(len(means), penalty), 0]
    is_trainable = np.r_[stddevs > 0, True]
    scales = np.where(stddevs > 0, stddevs, np.inf)
    step = np.zeros(len(weights))
    best_objective = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate_weights = weights - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            df, means, scales, candidate_weights
        )
        objective = loss + penalties @ candidate_weights**2 / 2
        if objective > best_objective:
            step /= 2
            continue
        weights = candidate_weights
        best_objective = objective
        gradient = gradient + penalties * weights
        hessian = hessian + np.diag(penalties)
        step[is_trainable] = np.linalg.lstsq(
            hessian[np.ix_(is_trainable, is_trainable)],
            gradient[is_trainable],
            rcond=None,
        )[0]
        if gradient @ step / 2 <= _TOLERANCE * max(objective, 1):
            break
    return (weights - step).tolist()


def _compute_loss_and_derivatives(
    df: DataFrame, means: np.ndarray, scales: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the summed log loss, its gradient and its Hessian at ``weights`` in one pass."""
    num_weights = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms = np.zeros(1 + num_weights + num_weights**2)
        for batch in batches:
            values = kernels.to_columns(batch["features"], len(means))
            design = np.vstack(
                [(values - means[:, None]) / scales[:, None], np.ones(len(batch))]
            )
            labels = batch[LABEL].to_numpy()
            log_odds = weights @ design
            probability = kernels.sigmoid(log_odds)
            loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
            gradient = design @ (probability - labels)
            design *= np.sqrt(probability * (1 - probability))
            terms += np.r_[loss, gradient, (design @ design.T).ravel()]
        yield pa.record_batch({"at": np.arange(len(terms)), "term": terms})

    partial_sums = df.select("features", LABEL).mapInArrow(
        aggregate_partition, "at long, term double"
    )
    totals = partial_sums.groupBy("at").agg(F.sum("term").alias("term")).toArrow()
    terms = totals.sort_by("at")["term"].to_numpy()
    return (
        terms[0],
        terms[1 : 1 + num_weights],
        terms[1 + num_weights :].reshape(num_weights, num_weights),
    )
