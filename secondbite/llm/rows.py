"""Row keys for documents, and helpers to join results back without shuffling every text."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    xxhash64,
)

from secondbite.cluster import default_settings, make_scratch_path

# The row key includes the text hash to distinguish rows that share an id.
ROW_KEY = ["id", "text_hash"]

# Sentinel for a null ``doc_id``, chosen so that it sorts last.
NULL_ID = 2**63 - 1

# Maximum number of 64-bit rows in a sparse join's bitmap, regardless of input size.
_BITMAP_WORDS = 1 << 20
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty()`` with invalid UTF-8, which Spark allows, replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def non_null_id() -> Column:
    """Return ``doc_id`` as ``id``, with nulls replaced by ``NULL_ID``."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID)).alias("id")


def row_key_columns() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [non_null_id(), xxhash64(text_or_empty()).alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, a non-null ``text``, and the row key."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *row_key_columns()
    )


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, so it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle files
    are cleaned up immediately rather than at a later garbage collection.
    """
    path = make_scratch_path(df.sparkSession, purpose)
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, since executors may not have this package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Join a wide ``left`` to ``right`` when few rows match; ``how`` is inner, left or left_anti.

    A size-bounded broadcast bitmap acts as a Bloom filter, so only rows that may match are
    shuffled. A fuller bitmap lets more rows through, but the result always equals a regular join.
    ``right`` is read twice, unless ``right_keys`` provides a cheaper source of its keys.
    """
    key_hash = xxhash64(*join_keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    key_source = right if right_keys is None else right_keys
    bitmap = key_source.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )

    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    candidates = left.join(broadcast(bitmap), is_set, "left_semi")
    joined = candidates.join(right.hint("merge"), list(join_keys), how)
    if how == "inner":
        return joined
    unmatched = left.join(broadcast(bitmap), is_set, "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)
