"""Streaming jobs that incrementally update tables from the order feed.

Each job has its own folder for its table and checkpoint. The resulting table reflects each message
exactly once, regardless of micro-batch boundaries, arrival order or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from secondbite.cluster import checkpoint, checkpoint_to_parquet
from secondbite.functions import dates
from secondbite.functions.months import Month
from secondbite.ml.model import Model
from secondbite.ml.scoring import prediction_columns, score
from secondbite.operators import windows
from secondbite.operators.features import (
    VALUE_COUNT_KEYS,
    VALUE_COUNTS,
    feature_snapshots,
    snapshots_from_value_counts,
    value_counts,
)
from secondbite.operators.labels import HORIZON_MONTHS
from secondbite.operators.matrix import feature_array, order_count
from secondbite.operators.messages import deduplicate_messages
from secondbite.operators.skew import lookup_join, split_hot_keys
from secondbite.operators.vocabulary import Vocabulary
from secondbite.schema import (
    LABEL,
    ORDERS,
    PREDICTED_PROBABILITY,
    TEXT_ID_ORDERS,
    conform_to_schema,
)
from secondbite.sources.keyed_table import KeyedTable
from secondbite.streaming.feed import batch_label, start, upsert_batches

_HISTORY_BATCH_LABEL = "history"
_IDS_PER_LANDED_BLOCK = 500_000
_SCORED_ORDERS_SCHEMA = StructType(
    [field for field in TEXT_ID_ORDERS if field.name != "city_id"]
)


def land_orders(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated messages to a table partitioned by order month.

    Repartitioning by month and message ID range prevents a few late orders from producing a small
    file per task. IDs are unique after deduplication, so each range is bounded even in a busy month.
    """
    writer = (
        deduplicate_messages(feed)
        .withColumn("year_month", dates.year_month(col("order_date")))
        .repartition("year_month", expr(f"message_id div {_IDS_PER_LANDED_BLOCK}"))
        .writeStream.format("parquet")
        .partitionBy("year_month")
        .option("path", f"{folder}/table")
    )
    return start(writer, feed.sparkSession, folder, trigger_interval)


def read_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages committed by ``land_orders``."""
    schema = (
        f"message_id bigint, sent_at timestamp, {ORDERS.toDDL()}, year_month string"
    )
    return spark.read.schema(schema).parquet(f"{folder}/table")


def track_daily_trend(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update daily order counts from deduplicated messages, including arbitrarily late data."""

    def aggregate_daily_counts(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("order_date").agg(
            count("*").alias("n_orders"), F.sum("is_failed").alias("n_failed")
        )

    table = _trend_table(feed.sparkSession, folder)
    messages = deduplicate_messages(
        feed.select("message_id", "order_date", "is_failed")
    )
    return start(
        upsert_batches(messages, table, aggregate_daily_counts),
        table.spark,
        folder,
        trigger_interval,
    )


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily total and failed order counts committed by ``track_daily_trend``."""
    return _trend_table(spark, folder).read()


def _trend_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/table",
        schema="order_date date, n_orders bigint, n_failed bigint",
        key="order_date",
        merge={name: F.sum(name) for name in ("n_orders", "n_failed")},
    )


def track_customer_activity(
    history: DataFrame,
    feed: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Backfill customer lifetime totals from history, then update them from deduplicated messages."""
    table = _activity_table(feed.sparkSession, folder)
    if table.last_upsert() is None:
        table.upsert(_aggregate_activity(history), _HISTORY_BATCH_LABEL)
    required_cols = [
        "customer_id",
        "order_date",
        "is_failed",
        "customer_order_rank",
        "amount_paid",
    ]
    messages = deduplicate_messages(feed.select("message_id", *required_cols))
    return start(
        upsert_batches(messages, table, _aggregate_activity),
        table.spark,
        folder,
        trigger_interval,
    )


def read_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Read each customer's order counts, latest order dates, highest rank and total spend."""
    return _activity_table(spark, folder).read()


def _aggregate_activity(orders: DataFrame) -> DataFrame:
    is_failed = col("is_failed") == 1
    return orders.groupBy("customer_id").agg(
        count_if(is_failed).alias("is_failed_sum"),
        count_if(~is_failed).alias("is_succeeded_sum"),
        F.max(when(is_failed, col("order_date"))).alias("last_failed_date"),
        F.max(when(~is_failed, col("order_date"))).alias("last_succeeded_date"),
        F.max("customer_order_rank").alias("customer_order_rank"),
        zeroifnull(F.sum("amount_paid")).alias("amount_paid_sum"),
    )


def _activity_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/table",
        schema="customer_id string, is_failed_sum bigint, is_succeeded_sum bigint, "
        "last_failed_date date, last_succeeded_date date, customer_order_rank int, "
        "amount_paid_sum double",
        key="customer_id",
        merge={
            "is_failed_sum": F.sum("is_failed_sum"),
            "is_succeeded_sum": F.sum("is_succeeded_sum"),
            "last_failed_date": F.max("last_failed_date"),
            "last_succeeded_date": F.max("last_succeeded_date"),
            "customer_order_rank": F.max("customer_order_rank"),
            "amount_paid_sum": F.sum("amount_paid_sum"),
        },
    )


def track_returns(
    history: DataFrame,
    feed: DataFrame,
    anchor: Month,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """For each customer active at ``anchor``, track the first order in the following six months.

    Duplicate messages do not change the minimum date, so no deduplication state is needed.
    """

    def aggregate_first_returns(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("customer_id").agg(
            lit(False).alias("watched"), F.min("order_date").alias("first_return_date")
        )

    table = _returns_table(feed.sparkSession, folder)
    if table.last_upsert() is None:
        active_customers = (
            windows.month_window(history, anchor).select("customer_id").distinct()
        )
        initial_state = {
            "watched": lit(True),
            "first_return_date": lit(None).cast("date"),
        }
        table.upsert(active_customers.withColumns(initial_state), _HISTORY_BATCH_LABEL)
    horizon_orders = feed.filter(windows.in_months(anchor + 1, anchor + HORIZON_MONTHS))
    return start(
        upsert_batches(horizon_orders, table, aggregate_first_returns),
        table.spark,
        folder,
        trigger_interval,
    )


def read_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current return status and first return date of each tracked customer."""
    has_returned = isnotnull("first_return_date").cast("int").alias("has_returned")
    tracked_customers = _returns_table(spark, folder).read().filter("watched")
    return tracked_customers.select("customer_id", has_returned, "first_return_date")


def _returns_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a table of all ordering customers, avoiding a per-batch join with ``watched`` ones."""
    return KeyedTable(
        spark,
        f"{folder}/table",
        schema="customer_id string, watched boolean, first_return_date date",
        key="customer_id",
        merge={
            "watched": bool_or("watched"),
            "first_return_date": F.min("first_return_date"),
        },
    )


def track_scores(
    history: DataFrame,
    feed: DataFrame,
    model: Model,
    anchor: Month,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Rescore customers as new orders arrive for the window ending at ``anchor``.

    History is read once, and orders in the window are stored sorted by customer. Each micro-batch
    upserts its new messages and reads back only the affected customers' orders. Customers that are
    hot keys in the history are stored as value counts instead, so their cost scales with the number
    of distinct values. For other customers, value counts would be several times larger than orders.
    """
    spark = feed.sparkSession
    vocabulary = Vocabulary.of_features(model.features)
    customer_key, *count_detail_cols = VALUE_COUNT_KEYS
    order_detail_cols = [
        name for name in _SCORED_ORDERS_SCHEMA.names if name != customer_key
    ]
    orders_table = KeyedTable(
        spark,
        f"{folder}/orders",
        _SCORED_ORDERS_SCHEMA.toDDL(),
        customer_key,
        merge={},
        details=order_detail_cols,
    )
    counts_table = KeyedTable(
        spark,
        f"{folder}/value-counts",
        VALUE_COUNTS,
        customer_key,
        {"n": F.sum("n")},
        details=count_detail_cols,
    )
    if orders_table.last_upsert() is None:
        orders_table.upsert(
            conform_to_schema(
                windows.month_window(history, anchor), _SCORED_ORDERS_SCHEMA
            ),
            _HISTORY_BATCH_LABEL,
        )
    if counts_table.last_upsert() is None:
        regular_orders, hot_orders = split_hot_keys(orders_table.read(), customer_key)
        hot_orders = regular_orders.limit(0) if hot_orders is None else hot_orders
        counts_table.upsert(value_counts(hot_orders, [anchor]), _HISTORY_BATCH_LABEL)
    scores_table = _score_table(spark, folder)

    def get_distinct_customers(df: DataFrame) -> DataFrame:
        return checkpoint_to_parquet(df.select(customer_key).distinct())

    hot_customers = get_distinct_customers(counts_table.read())
    has_hot_customers = not hot_customers.isEmpty()

    def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        new_orders = checkpoint_to_parquet(
            conform_to_schema(batch_df, _SCORED_ORDERS_SCHEMA)
        )
        # Spark replays the last batch after a crash; any of the tables may have committed it already.
        if scores_table.last_upsert() == label:
            return

        def upsert_and_read_affected(
            state_table: KeyedTable, updates: DataFrame
        ) -> DataFrame:
            if state_table.last_upsert() != label:
                state_table.upsert(updates, label)
            return checkpoint_to_parquet(
                state_table.read(get_distinct_customers(updates))
            )

        regular_updates = (
            lookup_join(new_orders, hot_customers, customer_key, "left_anti")
            if has_hot_customers
            else new_orders
        )
        features = feature_snapshots(
            upsert_and_read_affected(orders_table, regular_updates),
            [anchor],
            vocabulary,
        )
        if has_hot_customers:
            count_updates = value_counts(
                lookup_join(new_orders, hot_customers, customer_key, "left_semi"),
                [anchor],
            )
            features = features.union(
                snapshots_from_value_counts(
                    upsert_and_read_affected(counts_table, count_updates), vocabulary
                )
            )
        model_input = features.select(
            customer_key, order_count(), feature_array(model.features, vocabulary)
        )
        scores_table.upsert(
            score(model_input, model).select(
                customer_key, "n_orders", *prediction_columns()
            ),
            label,
        )

    messages = deduplicate_messages(
        feed.filter(windows.in_window(anchor)).drop("sent_at", "city_id")
    )
    return start(
        messages.writeStream.foreachBatch(rescore_batch),
        spark,
        folder,
        trigger_interval,
    )


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest score of each customer updated by the feed."""
    return _score_table(spark, folder).read()


def _score_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/table",
        schema=f"customer_id string, n_orders bigint, {LABEL} int, {PREDICTED_PROBABILITY} double",
        key="customer_id",
        merge={
            name: max_by(name, "version")
            for name in ("n_orders", LABEL, PREDICTED_PROBABILITY)
        },
    )
