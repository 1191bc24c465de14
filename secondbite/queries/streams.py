"""Queries that run a streaming job over the whole archived feed and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from secondbite.cluster import make_scratch_path
from secondbite.functions.months import Month
from secondbite.sources.model_store import load_latest_model
from secondbite.sources.tables import food_orders, table_path
from secondbite.streaming import jobs
from secondbite.streaming.feed import replay_feed

# Labels are anchored to the last month of the history, scores to the last month of the feed.
LABEL_ANCHOR = Month.parse("2017-02")
SCORE_ANCHOR = Month.parse("2017-04")


def stream_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed exactly once, handling redelivered and late-arriving messages."""
    work_dir = make_scratch_path(spark, "landed-orders")
    jobs.land_orders(_replay_order_feed(spark, folder), work_dir).awaitTermination()
    return jobs.read_landed_orders(spark, work_dir)


def stream_daily_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feed's orders per day, updating past days as late orders arrive."""
    work_dir = make_scratch_path(spark, "daily-trend")
    jobs.track_daily_trend(
        _replay_order_feed(spark, folder), work_dir
    ).awaitTermination()
    return jobs.daily_trend(spark, work_dir)


def stream_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap each customer's lifetime totals from the history and update them from the feed."""
    work_dir = make_scratch_path(spark, "activity")
    history = food_orders(spark, folder)
    jobs.track_customer_activity(
        history, _replay_order_feed(spark, folder), work_dir
    ).awaitTermination()
    return jobs.read_customer_activity(spark, work_dir)


def stream_return_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Track whether and when customers active in the last year order again in the feed."""
    work_dir = make_scratch_path(spark, "returns")
    history = food_orders(spark, folder)
    jobs.track_returns(
        history, _replay_order_feed(spark, folder), LABEL_ANCHOR, work_dir
    ).awaitTermination()
    return jobs.read_returns(spark, work_dir)


def stream_customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Update a customer's return probability whenever one of their orders arrives in the feed."""
    work_dir = make_scratch_path(spark, "scores")
    history = food_orders(spark, folder)
    model = load_latest_model(spark, folder)
    jobs.track_scores(
        history, _replay_order_feed(spark, folder), model, SCORE_ANCHOR, work_dir
    ).awaitTermination()
    return jobs.scores(spark, work_dir)


def _replay_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return replay_feed(spark, table_path(folder, "order_feed"))
