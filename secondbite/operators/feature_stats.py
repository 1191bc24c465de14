"""Per-feature statistics for a feature matrix: ranges, scaling, label correlation and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, posexplode, stddev_pop, transform, when

from secondbite.cluster import checkpoint, collect_bounded, create_small_dataframe
from secondbite.functions.months import Month
from secondbite.functions.statistics import correlation
from secondbite.operators.features import feature_snapshots
from secondbite.operators.matrix import FeatureMatrix, feature_array, feature_names
from secondbite.operators.ranking import exact_quantiles
from secondbite.operators.vocabulary import get_latest_date_and_vocabulary
from secondbite.schema import LABEL


def feature_ranges(matrix: FeatureMatrix) -> DataFrame:
    """Compute each feature's min, max, mean and population standard deviation."""
    ranges = (
        _explode_features(matrix.rows)
        .groupBy("position")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("std_value"),
        )
    )
    # Merging partial variances introduces rounding error even for constant features.
    stddev = when(col("min_value") == col("max_value"), 0.0).otherwise(col("std_value"))
    return _with_feature_names(ranges.withColumn("std_value", stddev), matrix.names)


def min_max_scale(matrix: FeatureMatrix, ranges: DataFrame) -> DataFrame:
    """Add ``scaled``: the features scaled from their fitted ``ranges`` to [0, 1], unclipped."""
    ranges_by_feature = {
        row.feature: row for row in collect_bounded(ranges, len(matrix.names), "ranges")
    }
    mins = [ranges_by_feature[name].min_value or 0.0 for name in matrix.names]
    scales = [
        (ranges_by_feature[name].max_value or 0.0) - min_value
        for name, min_value in zip(matrix.names, mins)
    ]
    return matrix.rows.withColumn("scaled", rescale_features(mins, scales))


def rescale_features(offsets: Sequence[float], scales: Sequence[float]) -> Column:
    """Map each element of ``features`` to (value - offset) / scale, or to 0 if the scale is 0."""
    offset = lit(list(offsets))
    scale = lit(list(scales))
    return transform(
        "features",
        lambda value, i: when(scale[i] > 0, (value - offset[i]) / scale[i]).otherwise(
            0.0
        ),
    )


def label_correlation(matrix: FeatureMatrix) -> DataFrame:
    """Compute each feature's per-class mean and its correlation with the label."""
    label, value = col(LABEL), col("value")
    stats_df = (
        _explode_features(matrix.rows, LABEL)
        .groupBy("position")
        .agg(
            avg(when(label == 1, value)).alias("mean_returning"),
            avg(when(label == 0, value)).alias("mean_lost"),
            correlation(value, label).alias("correlation"),
        )
    )
    return _with_feature_names(stats_df, matrix.names)


def feature_drift(orders: DataFrame, months_apart: int = 12) -> DataFrame:
    """Compare each feature's latest mean, exact median and stddev with ``months_apart`` earlier."""
    latest_date, vocabulary = get_latest_date_and_vocabulary(orders)
    names = feature_names(vocabulary)
    periods = {
        "before": Month.of(latest_date) - months_apart,
        "now": Month.of(latest_date),
    }
    snapshots = feature_snapshots(orders, list(periods.values()), vocabulary)
    feature_values = _explode_features(
        checkpoint(snapshots.select("anchor_month", feature_array(names, vocabulary))),
        "anchor_month",
    )

    keys = ["anchor_month", "position"]
    moments = feature_values.groupBy(*keys).agg(
        avg("value").alias("mean"), stddev_pop("value").alias("std")
    )
    medians = exact_quantiles(feature_values, keys, "value", {"median": 0.5})
    anchor = col("anchor_month")
    pivot_exprs = [
        F.max(when(anchor == str(month), col(statistic))).alias(f"{statistic}_{period}")
        for statistic in ("mean", "median", "std")
        for period, month in periods.items()
    ]
    return _with_feature_names(
        moments.join(medians, keys).groupBy("position").agg(*pivot_exprs), names
    )


def _explode_features(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per array element. These rows are aggregated map-side and never shuffled."""
    return df.select(
        *passthrough_columns, posexplode("features").alias("position", "value")
    )


def _with_feature_names(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``position`` with ``feature``. Features with no rows get null statistics."""
    spark = stats_df.sparkSession
    names_df = create_small_dataframe(
        spark, enumerate(names), "position int, feature string"
    )
    return names_df.join(stats_df, "position", "left").drop("position")
