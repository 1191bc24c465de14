"""Streaming helpers for the live order feed, whose messages arrive in a folder as Parquet files."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from secondbite.cluster import default_settings, make_scratch_path
from secondbite.schema import ORDER_FEED
from secondbite.sources.keyed_table import KeyedTable

# Deduplication state (message IDs) never expires, so keep it on disk, not on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the messages in ``folder``, with at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(ORDER_FEED).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_feed(spark: SparkSession, path: str, batches: int = 3) -> DataFrame:
    """Replay an archived feed table in roughly ``batches`` micro-batches, for backfills.

    The file source reads whole files, so an archive with too few is first split into smaller ones.
    """
    archive = spark.read.schema(ORDER_FEED).parquet(path)
    if len(archive.inputFiles()) < max(batches, 2):
        path = make_scratch_path(spark, "feed-replay")
        rows_per_file = math.ceil(archive.count() / batches)
        archive.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    files = spark.read.schema(ORDER_FEED).parquet(path).inputFiles()
    return read_feed(spark, path, max(1, math.ceil(len(files) / batches)))


def start(
    writer: DataStreamWriter,
    spark: SparkSession,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder``, so it can resume after a restart.

    ``trigger_interval`` sets how often to poll for new files, such as "5 minutes". If None, the
    query processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A streaming query copies the session config when it starts.
    with default_settings(spark, _STATE_STORE_CONFIG):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


def batch_label(batch_id: int) -> str:
    """Return the version label that identifies a micro-batch committed to a table."""
    return f"batch-{batch_id}"


def upsert_batches(
    messages: DataFrame,
    table: KeyedTable,
    compute_changes: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's changes into ``table`` exactly once.

    Spark replays the last batch after a failure. The table's latest upsert label shows whether
    that batch was already committed.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if table.last_upsert() == label:
            # Spark only commits the deduplication state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(compute_changes(batch_df), label)

    return messages.writeStream.foreachBatch(upsert_batch)
