"""Spark utilities for shared scratch space, checkpoints, small DataFrames and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS_SETTING = "spark.secondbite.concurrentJobs"

# Session config for the CLI commands. None of these settings affect results.
SESSION_SETTINGS = {
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep the generated feature code in the codegen cache across months and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="secondbite-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/secondbite/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    # Aliasing gives the columns new expression IDs. Without them, Spark can fail to resolve a join
    # between the checkpoint and its source DataFrame.
    return df.toDF(*df.columns).checkpoint()


def checkpoint_to_parquet(
    df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint ``df`` as Parquet, which is much smaller for wide rows and allows column pruning.

    Pass low-cardinality ``partition_cols`` to enable partition pruning on read.
    """
    path = make_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=list(partition_cols) or None)
    checkpointed_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return checkpointed_df.select(df.columns) if partition_cols else checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Persist ``df`` for reuse within a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield
    finally:
        df.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism, if needed, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver; raise instead of truncating if they exceed ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def get_max_concurrent_jobs(spark: SparkSession) -> int:
    """Return the maximum number of independent Spark jobs to submit concurrently."""
    return int(spark.conf.get(CONCURRENT_JOBS_SETTING, "8"))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(get_max_concurrent_jobs(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently and return the results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
