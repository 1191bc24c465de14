"""Queries that ingest, audit and export order and label data."""

from pyspark.sql import DataFrame, SparkSession

from secondbite.cluster import make_scratch_path
from secondbite.operators import deliveries
from secondbite.operators.windows import trailing_window
from secondbite.plans import holdout, ingest
from secondbite.schema import TEXT_ID_ORDERS
from secondbite.sources import stored
from secondbite.sources.csv_files import read_csv
from secondbite.sources.tables import food_orders, read_table, return_labels


def ingest_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered order files, quarantining bad lines, and return the stored orders."""
    path = make_scratch_path(spark, "orders")
    ingest.ingest_orders(read_table(spark, folder, "order_csv_lines"), path)
    return stored.read_ingested_orders(spark, path)


def order_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each order file's lines by status: accepted, blank or the rejection reason."""
    lines = read_table(spark, folder, "order_csv_lines")
    return deliveries.audit_files(lines, deliveries.ORDER_FILES)


def ingest_label_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the label files and return one stored label per customer with no label conflicts."""
    path = make_scratch_path(spark, "labels")
    ingest.ingest_labels(read_table(spark, folder, "label_csv_lines"), path)
    return stored.read_ingested_labels(spark, path)


def label_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each label file's lines by status: accepted, blank or the rejection reason."""
    lines = read_table(spark, folder, "label_csv_lines")
    return deliveries.audit_files(lines, deliveries.LABEL_FILES)


def order_history_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full order history as gzipped CSV and read it back with IDs as strings."""
    files = ingest.export_history(
        food_orders(spark, folder), make_scratch_path(spark, "history-csv")
    )
    return read_csv(spark, files, TEXT_ID_ORDERS, multiline=True)


def publish_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish orders from the history start date on, partitioned by month, and read them back."""
    path = make_scratch_path(spark, "history")
    ingest.publish_history(food_orders(spark, folder), path)
    return stored.read_history(spark, path)


def holdout_split_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a 5% customer holdout as test files and count the exported rows per customer."""
    recent_orders = trailing_window(food_orders(spark, folder))
    customers = holdout.draw_holdout(recent_orders, return_labels(spark, folder))
    path = make_scratch_path(spark, "holdout")
    holdout.export_holdout(recent_orders, customers, path)
    return holdout.with_exported_counts(customers, path)
