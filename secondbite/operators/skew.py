"""Utilities for handling data skew caused by hot keys, such as a shared guest account."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from secondbite.cluster import checkpoint, get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.secondbite.hotKeyRows"
BROADCAST_ROWS_SETTING = "spark.secondbite.broadcastRows"
TASK_ROWS_SETTING = "spark.secondbite.taskRows"

# Expected sample count for a key at the threshold; estimates its size to within a few percent.
_HOT_KEY_SAMPLE_HITS = 500
# Up to this many hot keys are inlined in the query plan as literals.
_MAX_COLLECTED_KEYS = 1000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows (None if there are no hot keys).

    A regular key has at most about ``spark.secondbite.hotKeyRows`` rows, so it fits in one task;
    a hot key needs a plan that distributes it. Every row is in exactly one of the two outputs,
    and null is treated like any other key.
    """
    _, hot_keys = _detect_hot_keys(df, key)
    return _split_by_hot_keys(df, key, hot_keys)


def split_and_repartition(
    df: DataFrame,
    key: str,
    copies: float = 1,
    pre_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame | None]:
    """Split out hot keys, apply ``pre_shuffle`` to the regular rows and repartition them by key.

    Spark sizes tasks by compressed shuffle bytes, a poor estimate when each row later expands to
    ``copies`` rows that are sorted. The partition count is increased so that each task handles at
    most about ``spark.secondbite.taskRows`` expanded rows, without extra memory or disk spill.
    """
    spark = df.sparkSession
    shuffle_partitions = get_shuffle_partitions(df)
    row_count, hot_keys = _detect_hot_keys(df, key)
    regular_df, hot_df = _split_by_hot_keys(df, key, hot_keys)
    n_tasks = math.ceil(
        row_count * copies / int(spark.conf.get(TASK_ROWS_SETTING, "750000"))
    )
    if n_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return pre_shuffle(regular_df).repartition(key), hot_df
    return (
        pre_shuffle(regular_df).repartition(max(n_tasks, shuffle_partitions), key),
        hot_df,
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a narrow table with few rows per key, avoiding hot-key stragglers.

    ``lookup`` is counted and then broadcast if small enough, so it should be cheap to read twice.
    Otherwise the join is salted.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_keys, how)
    return salted_join(df, lookup, join_keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting every hot value of the first join key.

    Hot-key rows are spread over all shuffle partitions, and their lookup rows replicated to each.
    """
    _, hot_keys = _detect_hot_keys(df, join_keys[0])
    if hot_keys is None:
        return df.join(lookup, list(join_keys), how)
    n_salts = when(col("_hot"), get_shuffle_partitions(df)).otherwise(1)
    salted = _with_salt(_flag_hot_keys(df, join_keys[0], hot_keys), n_salts).drop(
        "_hot"
    )
    replicated = _replicate_per_salt(
        _flag_hot_keys(lookup, join_keys[0], hot_keys), n_salts
    ).drop("_hot")
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Count a narrow table and check it has at most ``spark.secondbite.broadcastRows`` rows."""
    return df.count() <= int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "200000"))


def hot_key_sampling_params(spark: SparkSession) -> tuple[float, float]:
    """Return the sampling fraction and the sampled row count above which a key is hot.

    Sampling only selects the plan for a key. Either plan reads all of the key's rows and gives the
    same result.
    """
    limit = int(spark.conf.get(HOT_KEY_ROWS_SETTING, "50000"))
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / limit)
    return fraction, limit * fraction


def _detect_hot_keys(
    df: DataFrame, key: str
) -> tuple[float, list[int] | DataFrame | None]:
    """Return the estimated row count and the hashes of the hot keys.

    The hashes are a list if there are few, a DataFrame if there are many, and None if none exist.
    """
    fraction, threshold = hot_key_sampling_params(df.sparkSession)
    sample = (
        df.select(key).sample(fraction, seed=0).select(_key_hash(key).alias("_hash"))
    )
    is_total = col("_hash").isNull()
    hashes = (
        sample.rollup(col("_hash"))
        .count()
        .filter(is_total | (col("count") > threshold))
    )
    counts_by_hash = dict(hashes.orderBy("_hash").take(_MAX_COLLECTED_KEYS + 1))
    row_count = counts_by_hash.pop(None, 0) / fraction
    if len(counts_by_hash) < _MAX_COLLECTED_KEYS:
        return row_count, list(counts_by_hash) or None
    return row_count, checkpoint(
        hashes.filter(~is_total).select("_hash", lit(True).alias("_hot"))
    )


def _split_by_hot_keys(
    df: DataFrame, key: str, hot_keys: list[int] | DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    if hot_keys is None:
        return df, None
    flagged = _flag_hot_keys(df, key, hot_keys)
    return flagged.filter(~col("_hot")).drop("_hot"), flagged.filter("_hot").drop(
        "_hot"
    )


def _flag_hot_keys(
    df: DataFrame, key: str, hot_keys: list[int] | DataFrame
) -> DataFrame:
    if isinstance(hot_keys, list):
        return df.withColumn("_hot", _key_hash(key).isin(hot_keys))
    hashed = df.withColumn("_hash", _key_hash(key))
    if fits_broadcast(hot_keys):
        flagged = hashed.join(broadcast(hot_keys), "_hash", "left")
    else:
        n_salts = lit(get_shuffle_partitions(df))
        flagged = _with_salt(hashed, n_salts).join(
            _replicate_per_salt(hot_keys, n_salts), ["_hash", "_salt"], "left"
        )
    return flagged.drop("_hash", "_salt").withColumn("_hot", col("_hot").isNotNull())


def _key_hash(key: str) -> Column:
    """Return a non-null hash of the key that is the same for equal numbers of different widths."""
    return xxhash64(col(key).cast("string"))


def _with_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    # Salting by input partition id spreads even identical rows and is stable across task retries.
    return df.withColumn("_salt", spark_partition_id() % n_salts)


def _replicate_per_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    return df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
