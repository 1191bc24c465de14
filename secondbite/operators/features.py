"""Per-customer features over twelve-month windows of orders.

The features are grouped into ten blocks. Any subset of blocks, for any number of anchor months, is
computed in one aggregation, so there are no joins between blocks and orders are shuffled once.

Counts, sums and shares support partial aggregation, so they scale to a customer of any size.
Medians and the top restaurant need all of a customer's values. When those are requested, each
non-skewed customer's orders are collected in a single task. Orders with hot keys are scanned once
and reduced to *value counts* (per-customer value frequencies), from which every feature is derived.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from secondbite.cluster import checkpoint
from secondbite.functions import arrays, dates
from secondbite.functions.batches import (
    GroupedTable,
    matrix_to_list_array,
    rebatch_by_key,
    expand_array_column,
)
from secondbite.functions.months import Month
from secondbite.operators import windows
from secondbite.operators.ranking import exact_quantiles
from secondbite.operators.skew import split_and_repartition
from secondbite.operators.vocabulary import Vocabulary, get_latest_date_and_vocabulary
from secondbite.schema import AMOUNT_COLUMNS, CHANNELS

# Recency for a customer who has no order with a given outcome. This is a fill value, not a cap.
DEFAULT_RECENCY_DAYS = 365

# The blocks of the feature table and their columns, in output order.
FEATURE_BLOCKS = {
    "monthly_frequency": [
        f"numOfOrders_M_{lag}" for lag in range(1, windows.WINDOW_MONTHS + 1)
    ],
    "recency": ["last_order_in_days_failed", "last_order_in_days_succeeded"],
    "spend": [
        f"{amount}_{stat}" for amount in AMOUNT_COLUMNS for stat in ("sum", "median")
    ],
    "loyalty": ["customer_order_rank", "is_failed_sum", "is_succeeded_sum"],
    "hour": [f"hour_{hour}" for hour in range(24)],
    "weekday": [f"weekdays_{day}" for day in dates.WEEKDAYS],
    **{channel: [f"{channel}_shares"] for channel in CHANNELS},
    "top_restaurant": ["top_restaurant_perc"],
}
ALL_BLOCKS = tuple(FEATURE_BLOCKS)

# These blocks map each order to a slot index, such as its hour, and count orders per slot.
_SLOT_BLOCKS = ("monthly_frequency", "hour", "weekday", *CHANNELS)
_KEYS = ["customer_id", "anchor"]
_EMPTY_VOCABULARY = Vocabulary.of_features([])
_BASE_AGGREGATES = {
    "last_order_in_days_failed": f"coalesce(min(if(is_failed = 1, age, NULL)), {DEFAULT_RECENCY_DAYS})",
    "last_order_in_days_succeeded": f"coalesce(min(if(is_failed = 0, age, NULL)), {DEFAULT_RECENCY_DAYS})",
    **{f"{amount}_sum": f"coalesce(sum({amount}), 0D)" for amount in AMOUNT_COLUMNS},
    "customer_order_rank": "max(customer_order_rank)",
    "is_failed_sum": "sum(is_failed)",
    "is_succeeded_sum": "sum(1 - is_failed)",
}

# Per-order SQL expressions tracked in the value counts. ``measure`` indexes both dicts combined.
_NUMERIC_MEASURES = {
    "failed_age": "if(is_failed = 1, age, NULL)",
    "succeeded_age": "if(is_failed = 0, age, NULL)",
    **{name: name for name in ("monthly_frequency_slot", "hour_slot", "weekday_slot")},
    **{name: name for name in ("customer_order_rank", *AMOUNT_COLUMNS)},
}
_CATEGORICAL_MEASURES = {
    "restaurant": "restaurant_id",
    **{f"{name}_slot": f"{name}_id" for name in CHANNELS},
}
_MEASURE_INDEX = {
    name: index
    for index, name in enumerate([*_NUMERIC_MEASURES, *_CATEGORICAL_MEASURES])
}

VALUE_COUNT_KEYS = (*_KEYS, "measure", "value", "code")
VALUE_COUNTS = (
    "customer_id string, anchor int, measure int, value double, code string, n bigint"
)


def column_type(column: str) -> str:
    """Return the SQL type of a feature table column."""
    if column.endswith("_shares"):
        return "array<double>"
    if column in (*FEATURE_BLOCKS["recency"], "customer_order_rank"):
        return "int"
    return (
        "bigint"
        if column in (*FEATURE_BLOCKS["monthly_frequency"], *FEATURE_BLOCKS["loyalty"])
        else "double"
    )


def customer_features(
    orders: DataFrame,
    anchor: Month | None = None,
    vocabulary: Vocabulary | None = None,
    blocks: Sequence[str] = ALL_BLOCKS,
    batched: bool = False,
) -> DataFrame:
    """Return one feature row per customer who ordered in the twelve months ending with ``anchor``.

    ``anchor`` defaults to the month of the latest order and ``vocabulary`` to all codes in
    ``orders``. An out-of-vocabulary code gets no share but still counts towards the denominator.
    See ``feature_snapshots`` for ``batched``.
    """
    if vocabulary is None and set(blocks) & set(CHANNELS):
        latest_date, vocabulary = get_latest_date_and_vocabulary(orders)
        anchor = anchor or Month.of(latest_date)
    anchors = [anchor or windows.latest_month(orders)]
    snapshot = feature_snapshots(
        orders, anchors, vocabulary or _EMPTY_VOCABULARY, blocks, batched
    )
    return snapshot.drop("anchor_month")


def feature_snapshots(
    orders: DataFrame,
    anchors: Sequence[Month],
    vocabulary: Vocabulary,
    blocks: Sequence[str] = ALL_BLOCKS,
    batched: bool = False,
) -> DataFrame:
    """Compute the feature table as of each anchor, keyed by ``anchor_month`` and customer.

    ``batched`` aggregates non-skewed customers in Arrow batches instead of lists. It gives the
    same result faster, but requires Python workers and prevents pruning of unused columns.
    """
    orders = orders.where(_in_any_window(anchors))
    if "spend" not in blocks and "top_restaurant" not in blocks:
        encoded = _explode_by_anchor(_with_code_slots(orders, vocabulary), anchors)
        return _select_output_columns(
            _aggregate_with_counters(encoded, vocabulary, blocks), blocks
        )

    # Most customers have only a row or two, so partial aggregates would be larger than the orders.
    # Shuffling the orders instead also avoids shuffling the rows exploded for each anchor.
    regular_orders, hot_orders = split_and_repartition(
        orders,
        "customer_id",
        _mean_window_overlap(anchors),
        lambda df: _with_code_slots(df, vocabulary),
    )
    aggregate_fn = _aggregate_in_batches if batched else _aggregate_with_lists
    snapshots = _select_output_columns(
        aggregate_fn(_explode_by_anchor(regular_orders, anchors), vocabulary, blocks),
        blocks,
    )
    if hot_orders is None:
        return snapshots
    counts = checkpoint(value_counts(hot_orders, anchors))
    return snapshots.union(snapshots_from_value_counts(counts, vocabulary, blocks))


def value_counts(orders: DataFrame, anchors: Sequence[Month]) -> DataFrame:
    """Count the orders (``n``) with each value of each measure, per customer and window.

    The counts are additive across disjoint sets of orders and sufficient to derive every feature.
    """
    numeric_fields = [
        f"double({sql}) AS value, string(NULL) AS code"
        for sql in _NUMERIC_MEASURES.values()
    ]
    categorical_fields = [
        f"double(NULL) AS value, string({sql}) AS code"
        for sql in _CATEGORICAL_MEASURES.values()
    ]
    structs = [
        f"struct({index} AS measure, {fields})"
        for index, fields in enumerate([*numeric_fields, *categorical_fields])
    ]
    return (
        _explode_by_anchor(orders.where(_in_any_window(anchors)), anchors)
        .selectExpr(*_KEYS, f"inline(array({', '.join(structs)}))")
        .where("value IS NOT NULL OR code IS NOT NULL")
        .groupBy(*VALUE_COUNT_KEYS)
        .agg(count("*").alias("n"))
    )


def snapshots_from_value_counts(
    counts: DataFrame, vocabulary: Vocabulary, blocks: Sequence[str] = ALL_BLOCKS
) -> DataFrame:
    """Build snapshots from ``value_counts``, reading them twice but never all in one task."""

    def measure_expr(measure: str, sql: str = "value") -> str:
        return f"if(measure = {_MEASURE_INDEX[measure]}, {sql}, NULL)"

    def count_expr(measure: str, slot: int | None = None) -> str:
        weight = "n" if slot is None else f"if(value = {slot}, n, NULL)"
        return f"coalesce(sum({measure_expr(measure, weight)}), 0)"

    features = {
        **_slot_feature_exprs(
            vocabulary, blocks, occurrences=count_expr, known=count_expr
        ),
        "customer_order_rank": f"int(max({measure_expr('customer_order_rank')}))",
        "top_restaurant_perc": f"max({measure_expr('restaurant', 'n')}) / sum({measure_expr('restaurant', 'n')})",
    }
    for outcome in ("failed", "succeeded"):
        min_age = f"min({measure_expr(f'{outcome}_age')})"
        features[f"last_order_in_days_{outcome}"] = (
            f"int(coalesce({min_age}, {DEFAULT_RECENCY_DAYS}))"
        )
        features[f"is_{outcome}_sum"] = count_expr(f"{outcome}_age")

    code_slots = [
        when(
            col("measure") == _MEASURE_INDEX[f"{name}_slot"],
            vocabulary.position(name, "code"),
        )
        for name in CHANNELS
    ]
    df = counts.withColumn("value", coalesce("value", *code_slots))
    if "spend" in blocks:
        amounts = counts.where(
            col("measure").isin([_MEASURE_INDEX[name] for name in AMOUNT_COLUMNS])
        )
        medians = exact_quantiles(
            amounts, [*_KEYS, "measure"], "value", {"median": 0.5}, "n"
        )
        df = df.unionByName(medians, allowMissingColumns=True)
        for amount in AMOUNT_COLUMNS:
            features[f"{amount}_sum"] = (
                f"coalesce(sum({measure_expr(amount, 'value * n')}), 0D)"
            )
            features[f"{amount}_median"] = f"max({measure_expr(amount, 'median')})"
    return _select_output_columns(
        df.groupBy(*_KEYS).agg(*map(expr, _alias_exprs(features))), blocks
    )


def _select_output_columns(df: DataFrame, blocks: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "anchor_month", dates.format_month_index(col("anchor"))
    ).selectExpr(
        "anchor_month",
        "customer_id",
        *[column for block in blocks for column in FEATURE_BLOCKS[block]],
    )


def _in_any_window(anchors: Sequence[Month]) -> Column:
    if not anchors:
        return lit(False)
    return windows.in_months(windows.window_start(min(anchors)), max(anchors))


def _mean_window_overlap(anchors: Sequence[Month]) -> float:
    """Return the average number of windows per month, over the months in at least one window."""
    months = [
        anchor.index - lag for anchor in anchors for lag in range(windows.WINDOW_MONTHS)
    ]
    return len(months) / max(len(set(months)), 1)


def _with_code_slots(orders: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the vocabulary index of each channel's code as a slot column."""
    return orders.withColumns(
        {
            f"{channel}_slot": vocabulary.position(channel, f"{channel}_id")
            for channel in CHANNELS
        }
    )


def _explode_by_anchor(orders: DataFrame, anchors: Sequence[Month]) -> DataFrame:
    """Explode each order into one row per window containing it, with its age and slots there."""
    window_ends = ", ".join(
        f"({anchor.index}, DATE '{anchor.last_day}')" for anchor in anchors
    )
    return (
        orders.withColumn("month", dates.month_index(col("order_date")))
        .selectExpr(
            "*",
            f"inline(CAST(array({window_ends}) AS array<struct<anchor: int, ends: date>>))",
        )
        .where(f"anchor - month BETWEEN 0 AND {windows.WINDOW_MONTHS - 1}")
        .selectExpr(
            "*",
            "datediff(ends, order_date) + 1 AS age",
            "if(is_failed = 0, anchor - month, NULL) AS monthly_frequency_slot",
            "order_hour AS hour_slot",
            "weekday(order_date) AS weekday_slot",
        )
    )


def _aggregate_with_lists(
    orders: DataFrame, vocabulary: Vocabulary, blocks: Sequence[str]
) -> DataFrame:
    """Compute features for non-skewed customers, whose values fit in short lists."""
    list_exprs = {
        f"{block}_slot": f"collect_list({block}_slot)" for block in _SLOT_BLOCKS
    }
    for column in (*AMOUNT_COLUMNS, "restaurant_id"):
        list_exprs[column] = f"sort_array(collect_list({column}))"
    features = {
        **_slot_feature_exprs(vocabulary, blocks, arrays.occurrences, arrays.length),
        **{f"{amount}_median": arrays.median(amount) for amount in AMOUNT_COLUMNS},
        "top_restaurant_perc": arrays.top_share("restaurant_id"),
    }
    return _aggregate_totals(orders, list_exprs).selectExpr(
        *_KEYS, *_BASE_AGGREGATES, *_alias_exprs(features)
    )


def _aggregate_in_batches(
    orders: DataFrame, vocabulary: Vocabulary, blocks: Sequence[str]
) -> DataFrame:
    """Compute features for non-skewed customers in Arrow batches, without per-customer lists."""
    column_defs = [
        f"{name} {column_type(name)}"
        for block in blocks
        for name in FEATURE_BLOCKS[block]
    ]
    feature_schema = StructType.fromDDL(", ".join(["anchor int", *column_defs]))
    customer_field = orders.schema["customer_id"]
    arrow_schema = to_arrow_schema(feature_schema)
    codes = dict(vocabulary.codes)
    numeric_exprs = {
        **_NUMERIC_MEASURES,
        **{
            name: name
            for name in (
                "anchor",
                "is_failed",
                *[f"{channel}_slot" for channel in CHANNELS],
            )
        },
        "is_succeeded": "1 - is_failed",
    }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "lot"):
            grouped = GroupedTable(
                expand_array_column(batch, "numbers", list(numeric_exprs)), _KEYS
            )
            features = {
                **grouped.keys,
                "customer_order_rank": grouped.extreme(
                    "customer_order_rank", np.maximum
                ),
                "top_restaurant_perc": grouped.top_share("restaurant_id"),
            }
            for outcome in ("failed", "succeeded"):
                min_age = grouped.extreme(f"{outcome}_age", np.minimum)
                features[f"last_order_in_days_{outcome}"] = min_age.fill_null(
                    DEFAULT_RECENCY_DAYS
                )
                features[f"is_{outcome}_sum"] = grouped.total(f"is_{outcome}")
            for amount in AMOUNT_COLUMNS:
                features[f"{amount}_sum"] = grouped.total(amount).fill_null(0)
                features[f"{amount}_median"] = grouped.median(amount)
            for block in _SLOT_BLOCKS:
                slot_column = f"{block}_slot"
                columns = FEATURE_BLOCKS[block]
                if block in CHANNELS:
                    features[columns[0]] = matrix_to_list_array(
                        grouped.shares(slot_column, len(codes[block]))
                    )
                else:
                    aggregate_fn = (
                        grouped.occurrences
                        if block == "monthly_frequency"
                        else grouped.shares
                    )
                    features |= zip(
                        columns,
                        map(pa.array, aggregate_fn(slot_column, len(columns)).T.copy()),
                    )
            typed_columns = {
                field.name: features[field.name].cast(field.type)
                for field in arrow_schema
            }
            yield pa.RecordBatch.from_pydict(grouped.keys | typed_columns)

    # An integer hash sorts much faster than an id. Grouping by id resolves hash collisions.
    sorted_orders = orders.withColumn(
        "lot", F.hash("customer_id")
    ).sortWithinPartitions("lot")
    # Serialising rows to Python has a per-column cost, so pack the numeric columns into one array.
    packed = array(*[expr(f"double({sql})") for sql in numeric_exprs.values()]).alias(
        "numbers"
    )
    projected = sorted_orders.select("lot", "customer_id", "restaurant_id", packed)
    return projected.mapInArrow(
        aggregate_partition, StructType([customer_field, *feature_schema]).toNullable()
    )


def _aggregate_with_counters(
    orders: DataFrame, vocabulary: Vocabulary, blocks: Sequence[str]
) -> DataFrame:
    """Compute counts, sums and shares. Map-side partial aggregation makes this safe under skew."""
    counters = _slot_feature_exprs(
        vocabulary,
        blocks,
        occurrences=lambda column, slot: f"count(if({column} = {slot}, 1, NULL))",
        known=lambda column: f"count({column})",
    )
    return _aggregate_totals(orders, counters)


def _slot_feature_exprs(
    vocabulary: Vocabulary,
    blocks: Sequence[str],
    occurrences: Callable[[str, int], str],
    known: Callable[[str], str],
) -> dict[str, str]:
    """Build count and share SQL from per-slot (``occurrences``) and non-null (``known``) counts."""

    def share_exprs(block: str, num_slots: int) -> list[str]:
        total = f"greatest({known(f'{block}_slot')}, 1)"
        return [
            f"{occurrences(f'{block}_slot', slot)} / {total}"
            for slot in range(num_slots)
        ]

    features = {}
    for block in blocks:
        names = FEATURE_BLOCKS[block]
        if block == "monthly_frequency":
            features |= {
                name: occurrences(f"{block}_slot", lag)
                for lag, name in enumerate(names)
            }
        elif block in CHANNELS:
            shares_sql = ", ".join(share_exprs(block, len(vocabulary.codes[block])))
            features[names[0]] = f"CAST(array({shares_sql}) AS array<double>)"
        elif block in _SLOT_BLOCKS:
            features |= zip(names, share_exprs(block, len(names)))
    return features


def _aggregate_totals(orders: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    return orders.groupBy(*_KEYS).agg(
        *map(expr, _alias_exprs(_BASE_AGGREGATES | aggregates))
    )


def _alias_exprs(columns: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in columns.items()]
