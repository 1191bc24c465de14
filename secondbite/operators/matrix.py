"""Feature matrices for classifiers: one numeric ``features`` array per row, plus feature names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    get,
    lit,
    transform,
)

from secondbite.cluster import checkpoint_to_parquet
from secondbite.functions.months import Month
from secondbite.operators.features import (
    FEATURE_BLOCKS,
    customer_features,
    feature_snapshots,
)
from secondbite.operators.labels import (
    anchor_names,
    join_labels,
    labels_by_anchor,
    matured_anchors,
)
from secondbite.operators.vocabulary import Vocabulary, get_latest_date_and_vocabulary
from secondbite.schema import CHANNELS, LABEL


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame with a ``features`` array, the feature names and the latest anchor month."""

    rows: DataFrame
    names: Sequence[str]
    month: Month

    def with_rows(self, rows: DataFrame) -> FeatureMatrix:
        """Return a copy with ``rows`` replaced."""
        return replace(self, rows=rows)

    def checkpointed(self, partition_by: Sequence[str] = ()) -> FeatureMatrix:
        """Checkpoint to Parquet for repeated reads of the matrix or each ``partition_by`` group."""
        return self.with_rows(checkpoint_to_parquet(self.rows, partition_by))


def feature_names(vocabulary: Vocabulary) -> list[str]:
    """Return the names of all model inputs, in feature table order."""
    return list(_feature_exprs(vocabulary))


def feature_array(names: Sequence[str], vocabulary: Vocabulary) -> Column:
    """Assemble the ``features`` array, in ``names`` order, from a table built on ``vocabulary``.

    Features that are null or missing from the feature table are filled with 0.
    """
    exprs = _feature_exprs(vocabulary)
    values_sql = ", ".join(f"double({exprs.get(name, 'NULL')})" for name in names)
    # Without the lambda, Spark codegen emits one method for all features, too large to compile.
    array = expr(f"CAST(array({values_sql}) AS array<double>)")
    return transform(array, lambda value: coalesce(value, lit(0.0))).alias("features")


def feature_name_at(names: Sequence[str], index: Column) -> Column:
    """Return a ``feature`` column with the feature name at a zero-based array index."""
    return get(lit(list(names)).cast("array<string>"), index).alias("feature")


def order_count() -> Column:
    """Return the ``n_orders`` column for a feature table: the customer's orders in the window."""
    return (col("is_failed_sum") + col("is_succeeded_sum")).alias("n_orders")


def build_aligned_features(
    orders: DataFrame,
    names: Sequence[str],
    anchor: Month | None = None,
    extra_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Build customer features aligned to ``names``, plus ``extra_columns`` from the feature table.

    The vocabulary is derived from ``names``, so a customer's array does not depend on which codes
    other customers in the batch happen to use.
    """
    vocabulary = Vocabulary.of_features(names)
    feature_table = customer_features(orders, anchor, vocabulary, batched=True)
    return feature_table.select(
        "customer_id", *extra_columns, feature_array(names, vocabulary)
    )


def build_labelled_matrix(orders: DataFrame, labels: DataFrame) -> FeatureMatrix:
    """Build the matrix of labelled customers in the latest window, using all historical codes."""
    latest_date, vocabulary = get_latest_date_and_vocabulary(orders)
    names = feature_names(vocabulary)
    month = Month.of(latest_date)
    df = join_labels(build_aligned_features(orders, names, month), labels)
    return FeatureMatrix(df.select("customer_id", LABEL, "features"), names, month)


def build_rolling_matrix(
    orders: DataFrame, anchors: Sequence[Month], labels: DataFrame | None = None
) -> FeatureMatrix:
    """One row per anchor month and active customer, labelled by what the history shows next.

    Anchors whose six following months the history does not cover are left out. Given ``labels``,
    every anchor takes those instead, which shows how early a later return can be foreseen.
    """
    latest_date, vocabulary = get_latest_date_and_vocabulary(orders)
    names = feature_names(vocabulary)
    anchors = matured_anchors(anchors, latest_date)
    df = feature_snapshots(orders, anchors, vocabulary).select(
        "anchor_month", "customer_id", feature_array(names, vocabulary)
    )
    if labels is None:
        anchor_position = array_position(
            anchor_names(anchors), col("anchor_month")
        ).cast("int")
        # Using customer_id as the only join key avoids reshuffling the wide feature rows.
        joined = df.join(labels_by_anchor(orders, anchors), "customer_id")
        df = joined.withColumn(LABEL, element_at("labels", anchor_position))
    else:
        df = join_labels(df, labels)
    month = max(anchors, default=Month.of(latest_date))
    return FeatureMatrix(
        df.select("anchor_month", "customer_id", LABEL, "features"), names, month
    )


def _feature_exprs(vocabulary: Vocabulary) -> dict[str, str]:
    """Map each model input name to the SQL expression that reads it from the feature table."""
    exprs = {}
    for block, columns in FEATURE_BLOCKS.items():
        if block in CHANNELS:
            for index, code in enumerate(vocabulary.codes[block]):
                exprs[f"{block}_{code}"] = f"get({block}_shares, {index})"
        else:
            exprs |= {column.replace("_M_", "_M-"): column for column in columns}
    return exprs
