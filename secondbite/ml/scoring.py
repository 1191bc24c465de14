"""Customer scoring. Applying a model is a projection and does not require a shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from secondbite.functions.months import Month
from secondbite.functions.probabilities import PROBABILITY_CLIP, sigmoid
from secondbite.ml import kernels
from secondbite.ml.model import Model
from secondbite.operators.matrix import build_aligned_features
from secondbite.schema import LABEL, PREDICTED_PROBABILITY

# Weight of the recent model when it is blended with last year's model.
RECENT_WEIGHT = 0.75


def log_odds(model: Model, feature_names: Sequence[str] | None = None) -> Column:
    """Compute log-odds from ``features``, ordered as ``feature_names`` (default: the model's)."""
    feature_names = feature_names or model.features
    bias = model.bias
    trees = model.bind(feature_names)
    num_features = len(feature_names)

    @arrow_udf("double")
    def log_odds_udf(features: pa.Array) -> pa.Array:
        return pa.array(
            kernels.log_odds(kernels.to_columns(features, num_features), bias, trees)
        )

    return log_odds_udf("features")


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add ``log_odds``, ``probability`` and ``predicted`` to rows aligned with the model."""
    return with_predictions(df.withColumn("log_odds", log_odds(model)))


def with_predictions(df: DataFrame) -> DataFrame:
    """Add ``probability`` and the ``predicted`` class, both derived from ``log_odds``."""
    margin = col("log_odds")
    return df.withColumns(
        {"probability": sigmoid(margin), "predicted": (margin > 0).cast("int")}
    )


def score_orders(
    orders: DataFrame,
    model: Model,
    anchor: Month | None = None,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Score each customer in the window, retaining the ``keep`` columns of the feature table."""
    return score(
        build_aligned_features(orders, model.features, anchor, keep), model
    ).drop("features")


def prediction_columns() -> list[Column]:
    """Return the predicted class and probability columns, aliased for the output files."""
    return [
        col("predicted").alias(LABEL),
        col("probability").alias(PREDICTED_PROBABILITY),
    ]


def get_all_feature_names(models: Sequence[Model]) -> list[str]:
    """Return the distinct feature names across models, so they can share one feature array."""
    return list(dict.fromkeys(name for model in models for name in model.features))


def score_with_models(
    df: DataFrame, feature_names: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    """Return one scored row per input row and model, tagged with ``model_month``."""
    scores = array(*[log_odds(model, feature_names) for model in models]).cast(
        "array<double>"
    )
    months = lit([str(model.month) for model in models]).cast("array<string>")
    exploded_scores = explode(map_from_arrays(months, "_scores")).alias(
        "model_month", "log_odds"
    )
    passthrough_columns = [column for column in df.columns if column != "features"]
    return with_predictions(
        df.withColumn("_scores", scores).select(*passthrough_columns, exploded_scores)
    )


def score_by_anchor(
    df: DataFrame, feature_names: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    """Score each row with the model for its ``anchor_month``; scores are null if none matches."""
    params_by_month = {
        str(model.month): (model.bias, model.bind(feature_names)) for model in models
    }
    num_features = len(feature_names)

    @arrow_udf("double")
    def log_odds_by_anchor_udf(anchors: pa.Array, features: pa.Array) -> pa.Array:
        columns = kernels.to_columns(features, num_features)
        months = anchors.to_numpy(zero_copy_only=False)
        result = np.full(len(months), np.nan)
        for month, (bias, trees) in params_by_month.items():
            month_mask = months == month
            result[month_mask] = kernels.log_odds(
                columns.compress(month_mask, axis=1), bias, trees
            )
        return pa.array(result, mask=np.isnan(result))

    return with_predictions(
        df.withColumn("log_odds", log_odds_by_anchor_udf("anchor_month", "features"))
    )


def blend_scores(
    orders: DataFrame,
    recent: Model,
    seasonal: Model | None,
    recent_weight: float = RECENT_WEIGHT,
) -> DataFrame:
    """Blend the recent and seasonal models' probabilities to account for yearly seasonality."""
    feature_names = get_all_feature_names([recent, seasonal] if seasonal else [recent])
    seasonal_score = (
        sigmoid(log_odds(seasonal, feature_names))
        if seasonal
        else lit(None).cast("double")
    )
    weighted_score = recent_weight * col("recent_probability") + (
        1 - recent_weight
    ) * col("seasonal_probability")
    blended_score = coalesce(weighted_score, "recent_probability")
    return (
        build_aligned_features(orders, feature_names)
        .select(
            "customer_id",
            sigmoid(log_odds(recent, feature_names)).alias("recent_probability"),
            seasonal_score.alias("seasonal_probability"),
        )
        .withColumns(
            {
                LABEL: (blended_score > 0.5).cast("int"),
                PREDICTED_PROBABILITY: blended_score,
            }
        )
    )


def loss_curve(
    df: DataFrame, model: Model, patience: int, weight_col: str | None = None
) -> DataFrame:
    """Compute the log loss of labelled rows per boosting round and flag the early stopping round.

    ``best_round`` is the earliest round with the lowest loss so far. ``stops_here`` marks the
    first round that is at least ``patience`` rounds after it.
    """
    bias = model.bias
    trees = model.bind(model.features)
    num_features = len(model.features)
    rounds = np.unique([tree.round_no for tree in trees]).astype(np.int32)

    def compute_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(rounds))
        total_weight = np.zeros(len(rounds))
        for batch in batches:
            columns = kernels.to_columns(batch["features"], num_features)
            labels, weights = batch[LABEL].to_numpy(), batch["weight"].to_numpy()
            staged_losses = kernels.iter_staged_losses(
                columns, labels, bias, trees, PROBABILITY_CLIP
            )
            losses += [(loss * weights).sum() for loss in staged_losses]
            total_weight += weights.sum()
        if total_weight.any():
            yield pa.record_batch(
                {"round_no": rounds, "loss": losses, "weight": total_weight}
            )

    def exact_sum(column: str) -> Column:
        """Sum as decimals, so the result is order-independent and equal losses stay tied."""
        return F.sum(col(column).cast("decimal(38, 18)")).cast("double")

    cumulative_window = Window.orderBy("round_no")
    best_round = F.min(struct("log_loss", "round_no")).over(cumulative_window)[
        "round_no"
    ]
    stop_candidate = when(
        col("round_no") - col("best_round") >= patience, col("round_no")
    )
    return (
        df.select(
            "features",
            LABEL,
            (col(weight_col) if weight_col else lit(1.0)).alias("weight"),
        )
        .mapInArrow(
            compute_partition_losses, "round_no int, loss double, weight double"
        )
        .groupBy("round_no")
        .agg((exact_sum("loss") / exact_sum("weight")).alias("log_loss"))
        .withColumn("best_round", best_round)
        .withColumn(
            "stops_here",
            F.min(stop_candidate).over(cumulative_window).eqNullSafe(col("round_no")),
        )
    )
