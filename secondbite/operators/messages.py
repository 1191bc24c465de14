"""Feed message handling. Each message contains one order and may be delivered more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from secondbite.schema import conform_to_schema


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate a streaming or batch feed by ``message_id``.

    There is deliberately no watermark: a duplicate can arrive weeks after the original, and an
    order can be sent months late, so any watermark would double-count or drop some orders.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    # On a stream Spark shuffles every duplicate, so one hot message_id would overload a task.
    if feed.isStreaming:
        feed = feed.mapInArrow(deduplicate_within_batches, feed.schema)
    return feed.dropDuplicates(["message_id"])


def append_feed_orders(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Append the orders from already deduplicated feed messages to the order history."""
    return history.unionByName(conform_to_schema(messages, history.schema))
