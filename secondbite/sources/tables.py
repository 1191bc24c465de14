"""Readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from secondbite import schema

TABLE_SCHEMAS = {
    "food_orders": schema.ORDERS,
    "return_labels": schema.LABELS,
    "scoring_orders": schema.ORDERS,
    "order_feed": schema.ORDER_FEED,
    "order_csv_lines": schema.CSV_LINES,
    "label_csv_lines": schema.CSV_LINES,
    "saved_models": schema.SAVED_MODELS,
    "model_trees": schema.MODEL_TREES,
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path in a data folder, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def food_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order history, with one row per order attempt."""
    return read_table(spark, folder, "food_orders")


def return_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels: whether each customer reordered within six months after the history ends."""
    return read_table(spark, folder, "return_labels")


def scoring_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unlabelled batch of orders to score."""
    return read_table(spark, folder, "scoring_orders")
