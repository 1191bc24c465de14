"""Per-customer prediction explanations and global feature importance."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    rint,
    row_number,
    when,
)

from secondbite.ml import kernels, shapley
from secondbite.ml.model import Model
from secondbite.ml.scoring import with_predictions
from secondbite.operators.matrix import feature_name_at
from secondbite.operators.ranking import running_totals

NUM_REASONS = 3
NUM_VALUE_BINS = 5
# Magnitudes and values are compared at this precision so floating-point noise does not break ties.
TIE_DECIMALS = 9


def explain(df: DataFrame, model: Model, num_reasons: int = NUM_REASONS) -> DataFrame:
    """Score rows aligned with the model's features and decompose each score into contributions.

    ``contributions`` has one Shapley value per feature; their sum plus ``base_value`` equals
    ``log_odds``. ``strongest`` lists the indices of the largest absolute contributions, with ties
    broken by feature name.
    """
    bias = model.bias
    trees = model.bind(model.features)
    num_features = len(model.features)
    shapley_tables = [shapley.shapley_table(tree) for tree in trees]
    name_order = np.array(
        sorted(range(num_features), key=model.features.__getitem__), dtype=np.intp
    )

    @arrow_udf("log_odds double, contributions array<double>, strongest array<int>")
    def explain_batch(features: pa.Array) -> pa.Array:
        columns = kernels.to_columns(features, num_features)
        contributions = kernels.compute_feature_contributions(
            columns, trees, shapley_tables
        )
        top_indices = kernels.top_k_indices(
            contributions, name_order, min(num_reasons, num_features), TIE_DECIMALS
        )
        fields = {
            "log_odds": pa.array(kernels.log_odds(columns, bias, trees)),
            "contributions": kernels.to_arrays(contributions),
            "strongest": kernels.to_arrays(top_indices),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    base_value = lit(bias + sum(map(shapley.expected_value, trees))).alias("base_value")
    explained = df.withColumn("_parts", explain_batch("features"))
    return with_predictions(explained.select(*df.columns, "_parts.*", base_value))


def explode_contributions(
    explained: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per customer and feature, with the feature's value and contribution."""
    return _to_long_format(explained).select(
        "customer_id",
        feature_name_at(feature_names, col("position")),
        "feature_value",
        "contribution",
        "base_value",
    )


def top_reasons(explained: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return each customer's top signed contributions, ranked from 1 by magnitude."""
    position = col("position")
    return explained.select(
        "*", posexplode("strongest").alias("place", "position")
    ).select(
        "customer_id",
        (col("place") + 1).alias("reason_no"),
        feature_name_at(feature_names, position),
        col("features")[position].alias("feature_value"),
        col("contributions")[position].alias("contribution"),
        "base_value",
        "probability",
    )


def feature_importance(explained: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Rank features by mean absolute contribution."""
    return _with_importance_rank(
        _to_long_format(explained)
        .groupBy("position")
        .agg(avg(F.abs("contribution")).alias("mean_abs_contribution"))
        .select(
            feature_name_at(feature_names, col("position")), "mean_abs_contribution"
        )
    )


def compute_importance_from_bins(summary: DataFrame) -> DataFrame:
    """Compute feature importance from the output of ``bin_contributions_by_value``.

    Equivalent to ``feature_importance``, but avoids rescanning the customer rows.
    """
    mean = F.sum(col("n_customers") * col("mean_abs_contribution")) / F.sum(
        "n_customers"
    )
    return _with_importance_rank(
        summary.groupBy("feature").agg(mean.alias("mean_abs_contribution"))
    )


def bin_contributions_by_value(
    explained: DataFrame, feature_names: Sequence[str], num_bins: int = NUM_VALUE_BINS
) -> DataFrame:
    """Aggregate each feature's contributions into quantile bins of ascending feature value.

    A customer's bin is determined by the fraction of customers with a smaller value, so bins are
    roughly equal in size and equal values always share a bin.
    """
    value = col("feature_value")
    value_stats = (
        _to_long_format(explained)
        .groupBy("position", value)
        .agg(
            count("*").alias("n"),
            F.sum(value).alias("value_sum"),
            F.sum("contribution").alias("contribution_sum"),
            F.sum(F.abs("contribution")).alias("size_sum"),
            F.min("contribution").alias("lowest"),
            F.max("contribution").alias("highest"),
        )
    )
    # Spark rounds through decimals, which is slow, so each distinct value is rounded only once.
    rounded_value = when(value == rint(value), value).otherwise(
        F.round(value, TIE_DECIMALS)
    )
    rounded_stats = value_stats.groupBy("position", rounded_value.alias("level")).agg(
        *[
            F.sum(name).alias(name)
            for name in ("n", "value_sum", "contribution_sum", "size_sum")
        ],
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    value_bin = expr(f"int(1 + ({num_bins} * (seen - n)) div seen_total)").alias(
        "value_bin"
    )
    return (
        running_totals(rounded_stats, ["position"], ["level"], {"seen": col("n")})
        .groupBy(feature_name_at(feature_names, col("position")), value_bin)
        .agg(
            F.sum("n").alias("n_customers"),
            (F.sum("value_sum") / F.sum("n")).alias("mean_value"),
            (F.sum("contribution_sum") / F.sum("n")).alias("mean_contribution"),
            F.min("lowest").alias("min_contribution"),
            F.max("highest").alias("max_contribution"),
            (F.sum("size_sum") / F.sum("n")).alias("mean_abs_contribution"),
        )
    )


def _with_importance_rank(features: DataFrame) -> DataFrame:
    rank_window = Window.orderBy(desc("mean_abs_contribution"), "feature")
    return features.withColumn("importance_rank", row_number().over(rank_window))


def _to_long_format(explained: DataFrame) -> DataFrame:
    per_feature = posexplode("contributions").alias("position", "contribution")
    return explained.select("*", per_feature).withColumn(
        "feature_value", col("features")[col("position")]
    )
