"""Vocabulary of payment, platform and transmission codes, each of which has a share feature."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from secondbite.cluster import collect_bounded, create_small_dataframe
from secondbite.operators.windows import NO_ORDERS_DATE
from secondbite.schema import CHANNELS

# Every code becomes a model input. Use long format for categories with higher cardinality.
MAX_CODES_SETTING = "spark.secondbite.maxModelCodes"


@dataclass(frozen=True)
class Vocabulary:
    """The known codes for each channel, sorted by code point."""

    codes: Mapping[str, Sequence[str]]

    @classmethod
    def of_features(cls, features: Iterable[str]) -> Vocabulary:
        """Build a vocabulary from feature names such as ``payment_2104``."""
        parts = sorted({tuple(name.split("_", 1)) for name in features if "_" in name})
        return cls(
            {
                channel: [code for family, code in parts if family == channel]
                for channel in CHANNELS
            }
        )

    def entries(self) -> list[tuple[str, str]]:
        """Return all (channel, code) pairs in feature order."""
        return [(channel, code) for channel in CHANNELS for code in self.codes[channel]]

    def position(self, channel: str, column: str) -> Column:
        """Return the 0-based index of the code in ``column``; -1 if unknown, null if missing."""
        known_codes = lit(list(self.codes[channel])).cast("array<string>")
        return array_position(known_codes, col(column)).cast("int") - 1


def channel_codes(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per order and channel: the ``keep`` columns, ``family`` and ``code``."""
    codes = [col(f"{channel}_id").alias(channel) for channel in CHANNELS]
    return orders.unpivot(list(keep), codes, "family", "code")


def get_latest_date_and_vocabulary(orders: DataFrame) -> tuple[date, Vocabulary]:
    """Return the latest order date and the full vocabulary from a single column-pruned scan."""
    code_columns = [f"{channel}_id" for channel in CHANNELS]
    combinations = orders.groupBy(code_columns).agg(F.max("order_date").alias("day"))
    last_used = (
        channel_codes(combinations, keep=["day"])
        .groupBy("family", "code")
        .agg(F.max("day").alias("day"))
    )
    max_codes = int(orders.sparkSession.conf.get(MAX_CODES_SETTING, "2000"))
    rows = collect_bounded(
        last_used, max_codes, f"codes as model inputs; see {MAX_CODES_SETTING}"
    )
    features = [f"{row.family}_{row.code}" for row in rows if row.code is not None]
    latest_date = max((row.day for row in rows), default=NO_ORDERS_DATE)
    return latest_date, Vocabulary.of_features(features)


def share_features(orders: DataFrame) -> DataFrame:
    """Return one row per distinct hour or channel code, with the name of its share feature."""
    values = [col("order_hour").cast("string").alias("hour")]
    values += [col(f"{channel}_id").alias(channel) for channel in CHANNELS]
    return (
        orders.unpivot([], values, "family", "code")
        .filter(col("code").isNotNull())
        .distinct()
        .select(concat_ws("_", "family", "code").alias("feature"), "family", "code")
    )


def compare_with_feature_list(orders: DataFrame, features: Iterable[str]) -> DataFrame:
    """Report how scoring handles each channel feature in the orders or a model's feature list.

    ``status`` is ``matched`` if both have it, ``dropped`` if the code is unknown to the model and
    ``padded`` if no order uses it.
    """
    observed_codes = (
        channel_codes(orders, keep=["customer_id"])
        .filter(col("code").isNotNull())
        .groupBy("family", "code")
        .agg(
            count("*").alias("n_orders"),
            count_distinct("customer_id").alias("n_customers"),
        )
    )
    model_codes = create_small_dataframe(
        orders.sparkSession,
        [(*entry, True) for entry in Vocabulary.of_features(features).entries()],
        "family string, code string, listed boolean",
    )
    status = (
        when(col("listed").isNull(), "dropped")
        .when(col("n_orders").isNull(), "padded")
        .otherwise("matched")
    )
    return observed_codes.join(model_codes, ["family", "code"], "full").select(
        concat_ws("_", "family", "code").alias("feature"),
        status.alias("status"),
        zeroifnull("n_orders").alias("n_orders"),
        zeroifnull("n_customers").alias("n_customers"),
    )
