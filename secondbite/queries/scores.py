"""Queries that score customers with the saved models and evaluate the predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from secondbite.cluster import checkpoint, make_scratch_path
from secondbite.functions.months import Month
from secondbite.ml import scoring
from secondbite.ml.boosting import Boosting
from secondbite.ml.model import Model
from secondbite.operators import metrics
from secondbite.operators.labels import join_labels
from secondbite.operators.matrix import build_aligned_features
from secondbite.operators.messages import deduplicate_messages, append_feed_orders
from secondbite.operators.vocabulary import compare_with_feature_list
from secondbite.operators.windows import month_window
from secondbite.plans import predict, rescore, rolling
from secondbite.plans.acceptance import check_acceptance
from secondbite.sources.model_store import load_latest_model, load_models
from secondbite.sources.tables import (
    food_orders,
    read_table,
    return_labels,
    scoring_orders,
    table_path,
)

# The last month of the order history, plus the two months covered by the feed.
RESCORED_MONTHS = Month.parse("2017-02").through(Month.parse("2017-04"))


def aligned_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Align the batch's features to the latest model, padding missing and dropping unseen codes."""
    model = load_latest_model(spark, folder)
    return build_aligned_features(scoring_orders(spark, folder), model.features)


def feature_list_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Report batch codes unknown to the latest model, and model codes missing from the batch."""
    model = load_latest_model(spark, folder)
    return compare_with_feature_list(
        month_window(scoring_orders(spark, folder)), model.features
    )


def score_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log-odds, predicted class and return probability per customer in the new batch."""
    scored = scoring.score_orders(
        scoring_orders(spark, folder), load_latest_model(spark, folder)
    )
    return scored.select("customer_id", "log_odds", *scoring.prediction_columns())


def predict_from_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the predict command on the raw order files and read back its output."""
    output_path = make_scratch_path(spark, "result")
    predict.predict(spark, table_path(folder, "order_csv_lines"), folder, output_path)
    return predict.read_predictions(spark, output_path)


def predict_with_seasonal_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Run the predict command, blending the latest model with last year's seasonal model."""
    input_path = table_path(folder, "order_csv_lines")
    output_path = make_scratch_path(spark, "blended-result")
    predict.predict(
        spark, input_path, folder, output_path, recent_weight=scoring.RECENT_WEIGHT
    )
    return predict.read_predictions(spark, output_path)


def model_acceptance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the latest model meets the release criteria on the supplied test files."""
    order_lines = read_table(spark, folder, "order_csv_lines")
    label_lines = read_table(spark, folder, "label_csv_lines")
    model = load_latest_model(spark, folder)
    report_path = make_scratch_path(spark, "acceptance-report")
    return check_acceptance(order_lines, label_lines, model, report_path).summary


def blend_recent_and_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    """Blend the scores of the latest model and the model from 12 months earlier."""
    recent_model = load_latest_model(spark, folder)
    seasonal_model = next(
        iter(load_models(spark, folder, [recent_model.month - 12])), None
    )
    return scoring.blend_scores(
        food_orders(spark, folder), recent_model, seasonal_model
    )


def monthly_rescore_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore the history and feed for three months and return the upserted predictions."""
    messages = checkpoint(deduplicate_messages(read_table(spark, folder, "order_feed")))
    orders = append_feed_orders(food_orders(spark, folder), messages)
    model = load_latest_model(spark, folder)
    output_path = make_scratch_path(spark, "predictions")
    for anchor in RESCORED_MONTHS:
        rescore.rescore_month(orders, model, anchor, output_path)
    return rescore.prediction_table(spark, output_path).read()


def saved_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's accuracy and log loss on current customers to show model drift."""
    backtest_results = rolling.backtest_on_orders(
        food_orders(spark, folder),
        return_labels(spark, folder),
        load_models(spark, folder),
    )
    return backtest_results.select("model_month", "n_customers", "accuracy", "log_loss")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest model's confusion matrix."""
    return metrics.confusion_matrix(
        _score_labelled_customers(spark, folder, load_latest_model(spark, folder))
    )


def score_quality_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the latest model on customers with zero, one and multiple successful orders."""
    scored = _score_labelled_customers(
        spark, folder, load_latest_model(spark, folder), [metrics.loyalty_segment()]
    )
    return metrics.evaluate_predictions(scored, ["segment"]).select(
        "segment",
        "n_customers",
        "return_rate",
        "mean_probability",
        "accuracy",
        "log_loss",
    )


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest model's precision and recall at every score threshold."""
    return metrics.precision_recall(
        _score_labelled_customers(spark, folder, load_latest_model(spark, folder))
    )


def feature_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and predicted return rates, binned by top restaurant share."""
    model = load_latest_model(spark, folder)
    feature = "top_restaurant_perc"
    scored = _score_labelled_customers(spark, folder, model, keep=[feature])
    return metrics.feature_response(scored, col(feature), model.borders(feature))


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest model's loss per round and its stopping round at the default patience."""
    model = load_latest_model(spark, folder)
    features = build_aligned_features(food_orders(spark, folder), model.features)
    labelled = join_labels(features, return_labels(spark, folder))
    return scoring.loss_curve(labelled, model, Boosting.patience)


def _score_labelled_customers(
    spark: SparkSession, folder: str, model: Model, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Score customers and join their labels. Scoring first means the join shuffles narrow rows."""
    scored = scoring.score_orders(food_orders(spark, folder), model, keep=keep)
    return join_labels(scored, return_labels(spark, folder))
