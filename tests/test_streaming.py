"""Streaming jobs process messages exactly once across restarts, crashes and late duplicates."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from secondbite.operators.skew import HOT_KEY_ROWS_SETTING
from secondbite.operators.windows import month_window
from secondbite.queries import streams_sql
from secondbite.queries.streams import LABEL_ANCHOR, SCORE_ANCHOR
from secondbite.sources.keyed_table import KeyedTable
from secondbite.sources.model_store import load_latest_model
from secondbite.sources.tables import food_orders, table_path
from secondbite.streaming import jobs
from secondbite.streaming.feed import read_feed, replay_feed
from tests.support import assert_same_rows, with_scan_counter, run_sql

# Job name -> (start function, output reader, SQL for the expected final table).
JOBS = {
    "orders": (
        lambda history, feed, model, folder: jobs.land_orders(feed, folder),
        jobs.read_landed_orders,
        streams_sql.STREAM_ORDER_INGEST,
    ),
    "trend": (
        lambda history, feed, model, folder: jobs.track_daily_trend(feed, folder),
        jobs.daily_trend,
        streams_sql.STREAM_DAILY_ORDER_TREND,
    ),
    "activity": (
        lambda history, feed, model, folder: jobs.track_customer_activity(
            history, feed, folder
        ),
        jobs.read_customer_activity,
        streams_sql.STREAM_CUSTOMER_ACTIVITY,
    ),
    "returns": (
        lambda history, feed, model, folder: jobs.track_returns(
            history, feed, LABEL_ANCHOR, folder
        ),
        jobs.read_returns,
        streams_sql.STREAM_RETURN_LABELS,
    ),
    "scores": (
        lambda history, feed, model, folder: jobs.track_scores(
            history, feed, model, SCORE_ANCHOR, folder
        ),
        jobs.scores,
        streams_sql.STREAM_CUSTOMER_SCORES,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_batch_result_after_restarts_and_crashes(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    start_job, read_output, expected_sql = JOBS[name]
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    messages = pq.read_table(table_path(awkward_folder, "order_feed"))
    history = food_orders(spark, awkward_folder)
    model = load_latest_model(spark, awkward_folder)
    original_upsert = KeyedTable.upsert

    def run_job():
        start_job(
            history, read_feed(spark, str(input_dir), 1), model, job_dir
        ).awaitTermination()

    def upsert_then_fail_before_commit(table, changes, label):
        original_upsert(table, changes, label)
        if label == "batch-0":
            raise InterruptedError

    pq.write_table(messages[:100], input_dir / "first.parquet")
    # Simulate one crash for each table that the job upserts into.
    for _ in range({"orders": 0, "scores": 2}.get(name, 1)):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail_before_commit)
            run_job()
    run_job()
    # The second file duplicates half of the messages in the first.
    pq.write_table(messages[50:], input_dir / "second.parquet")
    run_job()
    run_job()

    assert_same_rows(read_output(spark, job_dir), run_sql(awkward_folder, expected_sql))


def test_scoring_batches_do_not_rescan_history(spark, awkward_folder, tmp_path):
    history, get_scan_count = with_scan_counter(food_orders(spark, awkward_folder))
    feed = replay_feed(spark, table_path(awkward_folder, "order_feed"))
    model = load_latest_model(spark, awkward_folder)
    query = jobs.track_scores(history, feed, model, SCORE_ANCHOR, str(tmp_path))
    query.awaitTermination()

    assert len(query.recentProgress) >= 3 and get_scan_count() == 1


def test_value_counts_are_stored_only_for_hot_keys(
    spark, awkward_folder, tmp_path, large_data_plans, configure
):
    configure(HOT_KEY_ROWS_SETTING, 3)
    history = food_orders(spark, awkward_folder)
    model = load_latest_model(spark, awkward_folder)
    feed = replay_feed(spark, table_path(awkward_folder, "order_feed"), batches=2)
    jobs.track_scores(
        history, feed, model, SCORE_ANCHOR, str(tmp_path)
    ).awaitTermination()
    order_counts = (
        month_window(history, SCORE_ANCHOR).groupBy("customer_id").count().collect()
    )
    stored_rows = (
        spark.read.parquet(f"{tmp_path}/value-counts/*/*")
        .select("customer_id")
        .collect()
    )

    hot_keys = {
        customer_id for customer_id, num_orders in order_counts if num_orders > 3
    }
    assert {row.customer_id for row in stored_rows} == hot_keys and 0 < len(
        hot_keys
    ) < len(order_counts)
    expected = run_sql(awkward_folder, streams_sql.STREAM_CUSTOMER_SCORES)
    assert_same_rows(jobs.scores(spark, str(tmp_path)), expected)


def test_repeated_messages_are_deduplicated_before_shuffle(
    spark, awkward_folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    messages = pq.read_table(table_path(awkward_folder, "order_feed"))
    pq.write_table(messages.take([0] * 50_000), input_dir / "flood.parquet")
    query = jobs.land_orders(read_feed(spark, str(input_dir)), job_dir)
    query.awaitTermination()

    assert jobs.read_landed_orders(spark, job_dir).count() == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 50
    )


def test_small_batch_writes_one_file_per_month(spark, awkward_folder, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    messages = pq.read_table(table_path(awkward_folder, "order_feed")).drop_columns(
        "message_id"
    )
    messages_with_ids = messages.append_column(
        "message_id", [list(range(len(messages)))]
    )
    pq.write_table(messages_with_ids, input_dir / "batch.parquet")
    jobs.land_orders(read_feed(spark, str(input_dir)), job_dir).awaitTermination()

    landed_df = jobs.read_landed_orders(spark, job_dir)
    assert landed_df.count() == len(messages)
    assert (
        len(landed_df.inputFiles()) == landed_df.select("year_month").distinct().count()
    )


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, awkward_folder, tmp_path
):
    original_conf = spark.conf.getAll
    feed = replay_feed(spark, table_path(awkward_folder, "order_feed"))
    query = jobs.land_orders(feed, str(tmp_path))
    query.awaitTermination()

    assert len([batch for batch in query.recentProgress if batch.numInputRows]) == 3
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf
