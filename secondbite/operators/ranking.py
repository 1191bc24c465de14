"""Running totals and exact quantiles over groups too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from secondbite.cluster import checkpoint, get_shuffle_partitions
from secondbite.operators.skew import fits_broadcast


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    weights: Mapping[str, Column],
    slices: Column | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Add each weight's cumulative sum (``name``) and total (``name_total``) within its group.

    A plain window would sort each group in one task. Instead, the sort order is split into slices
    that are summed independently, and only the slice totals are combined to compute the offsets.

    ``slices`` is an integer column that is non-decreasing along ``order``; ``df`` is then read
    twice. If omitted, the slices are range partitions, which handle any distribution, and ``df``
    is checkpointed. ``wanted`` is a predicate on the running totals ``name_start`` and
    ``name_end`` that selects the slices to return. Null group keys form a regular group.
    """
    num_partitions = get_shuffle_partitions(df)
    sliced = (
        _with_range_partition_id(df, groups, order)
        if slices is None
        else df.withColumn("_slice", slices)
    )
    keys = [*groups, "_slice"]
    # A struct join key is null-safe: structs compare equal even when their fields are null.
    join_key = struct(*keys)

    offsets = _partition_offsets(sliced, groups, weights)
    offsets = offsets if wanted is None else offsets.filter(wanted)
    offsets = checkpoint(offsets.withColumn("_place", join_key).drop(*keys))
    # Assign slices to partitions round-robin. Hash partitioning would spread them unevenly, and
    # AQE would coalesce the partitions whose rows compress well.
    repartitioned = (
        sliced.withColumn("_place", join_key)
        .join(broadcast(offsets) if fits_broadcast(offsets) else offsets, "_place")
        .drop("_place")
        .withColumn("_task", pmod("_slice", num_partitions).cast("int"))
        .repartitionById(num_partitions, "_task")
    )

    slice_window = Window.partitionBy(*keys, "_task").orderBy(*order)
    cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        name: col(f"{name}_start") + F.sum(weight).over(cumulative_window)
        for name, weight in weights.items()
    }
    bound_columns = [
        f"{name}_{suffix}" for name in weights for suffix in ("start", "end")
    ]
    return repartitioned.withColumns(totals).drop("_slice", "_task", *bound_columns)


def _with_range_partition_id(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition id as ``_slice``, checkpointing because the bounds are sampled."""
    # The input partition id is the last sort key, so even a run of equal rows can be split.
    range_partitioned = df.withColumn(
        "_slice", spark_partition_id()
    ).repartitionByRange(get_shuffle_partitions(df), *groups, *order, "_slice")
    return checkpoint(range_partitioned.withColumn("_slice", spark_partition_id()))


def _partition_offsets(
    sliced: DataFrame, groups: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    group_window = Window.partitionBy(*groups)
    bounds = {}
    for name in weights:
        end_offset = F.sum(name).over(group_window.orderBy("_slice"))
        bounds[f"{name}_start"] = end_offset - col(name)
        bounds[f"{name}_end"] = end_offset
        bounds[f"{name}_total"] = F.sum(name).over(group_window)
    sums = [F.sum(weight).alias(name) for name, weight in weights.items()]
    return (
        sliced.groupBy(*groups, "_slice").agg(*sums).withColumns(bounds).drop(*weights)
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    count_column: str | None = None,
) -> DataFrame:
    """Return one row per group that has a non-null value, with a column per named quantile.

    With the n values sorted and indexed from 0, quantile q lies at q * (n - 1), interpolated
    linearly. Equal values are counted before the shuffle, no task holds a whole group, and only
    the slices that contain a quantile are sorted. If the input is already aggregated,
    ``count_column`` names the column with each value's frequency.
    """
    positions = {name: (col("seen_total") - 1) * q for name, q in quantiles.items()}
    contains_quantile = [
        (col("seen_start") <= ceil(position)) & (col("seen_end") > floor(position))
        for position in positions.values()
    ]
    non_null = df.filter(col(value_column).isNotNull())
    if count_column:
        counts = non_null.select(
            *groups, value_column, col(count_column).alias("count")
        )
    else:
        counts = non_null.groupBy(*groups, value_column).count()
    ranked = running_totals(
        counts,
        groups,
        [value_column],
        {"seen": col("count")},
        wanted=reduce(or_, contains_quantile),
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("seen") > position, col(value_column)))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        weight = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return ranked.groupBy(*groups).agg(
        *[interpolate(position).alias(name) for name, position in positions.items()]
    )
