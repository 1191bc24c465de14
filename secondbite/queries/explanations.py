"""Queries that explain the latest saved model's scores for the new batch of orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from secondbite.ml import explain
from secondbite.operators.matrix import build_aligned_features
from secondbite.sources.model_store import load_latest_model
from secondbite.sources.tables import scoring_orders


def shap_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each customer's log-odds into an exact Shapley value per feature."""
    return explain.explode_contributions(*_compute_shap_values(spark, folder))


def shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by their mean absolute contribution to customer scores."""
    return explain.feature_importance(*_compute_shap_values(spark, folder))


def shap_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each feature's contribution, binned by feature value."""
    return explain.bin_contributions_by_value(
        *_compute_shap_values(spark, folder)
    ).drop("mean_abs_contribution")


def customer_top_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three features that contribute most to each customer's prediction."""
    return explain.top_reasons(*_compute_shap_values(spark, folder))


def _compute_shap_values(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Sequence[str]]:
    model = load_latest_model(spark, folder)
    features = build_aligned_features(scoring_orders(spark, folder), model.features)
    return explain.explain(features, model), model.features
