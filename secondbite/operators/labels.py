"""Clean supplied return labels, derive labels from the order history, and compute return rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from secondbite.functions.months import Month
from secondbite.operators import windows
from secondbite.operators.vocabulary import channel_codes
from secondbite.schema import LABEL

# A customer has returned if they order again within this many months.
HORIZON_MONTHS = 6

# Twelve consecutive anchors, starting at the first month with a full window of history.
_FIRST_ANCHOR = Month.of(windows.HISTORY_START) + (windows.WINDOW_MONTHS - 1)
ROLLING_ANCHORS = tuple(_FIRST_ANCHOR.through(_FIRST_ANCHOR + 11))


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled customer; duplicates are expected to have the same label."""
    return labels.groupBy("customer_id").agg(F.max(LABEL).alias(LABEL))


def join_labels(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join the deduplicated labels, dropping unlabelled customers and unmatched labels."""
    return customers.join(deduplicate_labels(labels), "customer_id")


def active_labels(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one label for each labelled customer who appears in ``orders``."""
    return join_labels(orders.select("customer_id").distinct(), labels)


def matured_anchors(anchors: Sequence[Month], latest_date: date) -> list[Month]:
    """Return anchors whose horizon has fully elapsed; later ones would mislabel returners."""
    return [
        anchor
        for anchor in anchors
        if (anchor + HORIZON_MONTHS).last_day <= latest_date
    ]


def anchor_names(anchors: Sequence[Month]) -> Column:
    """Return the anchors as an array literal of ``yyyy-MM`` strings."""
    return lit([str(anchor) for anchor in anchors]).cast("array<string>")


def labels_by_anchor(orders: DataFrame, anchors: Sequence[Month]) -> DataFrame:
    """Build each customer's ``labels`` array: 1 or 0 per anchor, null if inactive in its window."""
    labels, date_filter = [], lit(False)
    for anchor in anchors:
        in_window = windows.in_window(anchor)
        in_horizon = windows.in_months(anchor + 1, anchor + HORIZON_MONTHS)
        labels.append(when(bool_or(in_window), bool_or(in_horizon)))
    if anchors:
        date_filter = windows.in_months(
            windows.window_start(min(anchors)), max(anchors) + HORIZON_MONTHS
        )
    per_customer = orders.filter(date_filter).groupBy("customer_id")
    return per_customer.agg(array(*labels).cast("array<int>").alias("labels"))


def forward_labels(
    orders: DataFrame, anchors: Sequence[Month] = ROLLING_ANCHORS
) -> DataFrame:
    """Label customers active at each matured anchor by whether they reorder within six months."""
    anchors = matured_anchors(anchors, windows.latest_order_date(orders))
    return (
        labels_by_anchor(orders, anchors)
        .select("customer_id", posexplode("labels").alias("place", LABEL))
        .filter(col(LABEL).isNotNull())
        .select(
            get(anchor_names(anchors), "place").alias("anchor_month"),
            "customer_id",
            LABEL,
        )
    )


def label_coverage(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a one-row summary of the overlap between ordering and labelled customers."""
    tagged = orders.selectExpr(
        "customer_id", "true AS ordering", "false AS labelled"
    ).unionByName(
        labels.selectExpr("customer_id", "false AS ordering", "true AS labelled")
    )
    return (
        tagged.groupBy("customer_id")
        .agg(
            bool_or("ordering").alias("ordering"), bool_or("labelled").alias("labelled")
        )
        .selectExpr(
            "count_if(ordering) AS n_ordering",
            "count_if(labelled) AS n_labelled",
            "count_if(ordering AND labelled) AS n_both",
            "count(*) AS n_either",
        )
        .withColumn("perc_labeled", try_divide(100 * col("n_both"), "n_either"))
    )


def class_balance(labels: DataFrame) -> DataFrame:
    """Compute each class's row, customer and duplicated customer counts, share and class weight."""
    global_window = Window.partitionBy()
    customer_count = col("n_customers")
    return (
        labels.groupBy("customer_id", LABEL)
        .count()
        .groupBy(LABEL)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_customers"),
            count_if(col("count") > 1).alias("n_repeated"),
        )
        .withColumns(
            {
                "class_share": customer_count
                / F.sum(customer_count).over(global_window),
                "class_weight": F.max(customer_count).over(global_window)
                / customer_count,
            }
        )
    )


def return_rate_by_order_rank(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the return rate by highest lifetime order rank, using rank 0 where it is missing."""
    ranks = orders.groupBy("customer_id").agg(
        zeroifnull(F.max("customer_order_rank")).alias("highest_rank")
    )
    return _return_rates(join_labels(ranks, labels), ["highest_rank"])


def return_rate_by_channel(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the return rate among the users of each payment, platform and transmission code."""
    customer_codes = (
        channel_codes(orders, keep=["customer_id"])
        .filter(col("code").isNotNull())
        .distinct()
    )
    return _return_rates(join_labels(customer_codes, labels), ["family", "code"])


def _return_rates(customers: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return customers.groupBy(*group_by).agg(
        count("*").alias("n_customers"),
        F.sum(LABEL).alias("n_returning"),
        avg(LABEL).alias("return_rate"),
    )
