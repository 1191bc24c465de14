"""Conversion of feature rows to training inputs: ML vectors and bin indices.

Spark ML samples each partition to find a tree's split candidates, so vectors are partitioned based
on the data alone, never on the cluster. Bins use exact quantiles and do not depend on
partitioning.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from secondbite.ml import kernels
from secondbite.operators.ranking import running_totals

FIT_PARTITIONS_SETTING = "spark.secondbite.fitPartitions"

QUANTILES = 32
_SMALLEST_BIN_SHARE = 1 / 256

# Training makes many quick passes over the rows, so tiny tasks would be mostly overhead.
_SMALLEST_TASK_ROWS = 5_000
_LARGEST_TASK_ROWS = 500_000


def to_ml_vectors(rows: DataFrame) -> DataFrame:
    """Convert ``features`` to Spark ML vectors in sorted, evenly sized partitions.

    The partition count scales with the row count unless ``spark.secondbite.fitPartitions`` is set.
    """
    num_rows = max(rows.count(), 1)
    default_partitions = math.ceil(
        max(math.sqrt(num_rows / _SMALLEST_TASK_ROWS), num_rows / _LARGEST_TASK_ROWS)
    )
    num_partitions = int(
        rows.sparkSession.conf.get(FIT_PARTITIONS_SETTING, str(default_partitions))
    )
    return (
        rows.repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id", "features")
        .withColumn("features", array_to_vector("features"))
    )


def compress_vectors(vectors: DataFrame, num_features: int) -> DataFrame:
    """Convert each feature vector to sparse format when that is smaller."""
    size_hint = VectorSizeHint(
        inputCol="_dense", size=num_features, handleInvalid="optimistic"
    )
    assembler = VectorAssembler(inputCols=["_dense"], outputCol="features")
    dense_df = size_hint.transform(vectors.withColumnRenamed("features", "_dense"))
    return assembler.transform(dense_df).select(vectors.columns)


def compute_bin_borders(rows: DataFrame, num_features: int) -> list[list[float]]:
    """Compute each feature's bin borders over all ``rows``, in ascending order."""
    value_counts = (
        _batch_value_counts(rows, num_features)
        .groupBy("at", "value")
        .agg(F.sum("n").alias("n"))
    )
    cumulative_counts = running_totals(
        value_counts, ["at"], ["value"], {"seen": col("n")}
    )
    quantile_sql = f"{QUANTILES} * ({{}}) div seen_total"
    quantiles_df = cumulative_counts.filter(
        f"{quantile_sql.format('seen')} > {quantile_sql.format('seen - n')}"
    )
    quantiles_by_feature = [[] for _ in range(num_features)]
    for row in sorted(quantiles_df.collect(), key=lambda row: row.seen):
        quantiles_by_feature[row.at].append(row)
    return [
        _borders_from_quantiles(quantile_rows) for quantile_rows in quantiles_by_feature
    ]


def bin_features(rows: DataFrame, borders: Sequence[Sequence[float]]) -> DataFrame:
    """Replace each feature value with its bin index: the number of borders it exceeds."""

    @arrow_udf("array<tinyint>")
    def bin_indices_udf(features: pa.Array) -> pa.Array:
        columns = kernels.to_columns(features, len(borders))
        return kernels.to_arrays(kernels.compute_bin_indices(columns, borders))

    return rows.withColumn("features", bin_indices_udf("features"))


def _batch_value_counts(rows: DataFrame, num_features: int) -> DataFrame:
    """Count rows (``n``) by feature position (``at``) and ``value`` within each Arrow batch."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Cast to float32 to group values that differ only because of summation order.
            with np.errstate(over="ignore"):
                values = kernels.to_columns(batch["features"], num_features).astype(
                    np.float32
                )
            values.sort()
            is_run_start = np.ones(values.shape, bool)
            is_run_start[:, 1:] = values[:, 1:] != values[:, :-1]
            starts = np.flatnonzero(is_run_start)
            runs = [
                starts // len(batch),
                values.take(starts),
                np.diff(starts, append=values.size),
            ]
            yield pa.record_batch(runs, ["at", "value", "n"])

    return rows.select("features").mapInArrow(
        count_values, "at bigint, value float, n bigint"
    )


def _borders_from_quantiles(quantile_rows: Sequence[Row]) -> list[float]:
    """Compute one feature's bin borders. A value filling a whole quantile gets one on each side."""
    borders, binned_count = [], 0
    for row in quantile_rows:
        value = np.float32(row.value)
        min_bin_size = row.seen_total * _SMALLEST_BIN_SHARE
        lower_candidates = (
            [(row.seen - row.n, -np.inf)] if QUANTILES * row.n >= row.seen_total else []
        )
        for count_below, direction in [*lower_candidates, (row.seen, np.inf)]:
            if (
                min(count_below - binned_count, row.seen_total - count_below)
                >= min_bin_size
            ):
                borders.append(
                    (float(value) + float(np.nextafter(value, direction))) / 2
                )
                binned_count = count_below
    return borders
