"""Jobs that ingest orders and labels, and publish or export the order history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from secondbite.cluster import checkpoint, ensure_min_parallelism
from secondbite.functions import dates
from secondbite.functions.statistics import content_digest
from secondbite.operators import deliveries, windows
from secondbite.operators.skew import lookup_join
from secondbite.schema import ORDER_COLUMNS
from secondbite.sources import stored
from secondbite.sources.csv_files import write_csv
from secondbite.sources.versions import has_version, new_version, write_report


def ingest_orders(lines: DataFrame, path: str, replace: bool = False) -> str:
    """Store a delivery's accepted orders, quarantine its rejected lines and return the folder.

    Re-ingesting an unchanged file adds no rows. A corrected or extended file replaces its previous
    version. If that would drop previously accepted orders, the whole delivery is rejected with a
    ``ValueError``, unless ``replace`` is set.

    Accepted and quarantined rows are two partitions of one write, so each line is parsed once.
    """
    spark = lines.sparkSession
    # Filter blank lines on the raw text to avoid computing the status twice.
    lines = lines.filter(col("line_text") != "")
    files = lines.groupBy("file_name").agg(content_digest(["line_no", "line_text"]))
    if has_version(spark, path):
        existing_files = stored.ingested_files(spark, path).toDF(
            "file_name", "replaces", "before"
        )
        files = files.join(existing_files, "file_name", "left").filter(
            "NOT digest <=> before"
        )
        files = checkpoint(files.drop("before"))
        if not replace:
            _check_no_lost_orders(lines, files.filter("replaces IS NOT NULL"), path)
        lines = lookup_join(lines, files, "file_name", "left_semi")
    else:
        files = files.withColumn("replaces", lit(None).cast("int"))

    status = col("status")
    is_rejected = status != deliveries.ACCEPTED
    rows = deliveries.validate_lines(lines, deliveries.ORDER_FILES).select(
        "file_name",
        "line_no",
        *ORDER_COLUMNS,
        when(is_rejected, col("line_text")).alias("line_text"),
        when(is_rejected, status).alias("reason"),
        when(is_rejected, "quarantine").otherwise("accepted").alias("part"),
    )
    files = files.withColumn(
        "part", expr("if(replaces IS NULL, 'new_files', 'changed_files')")
    )
    with new_version(spark, path, stored.INGESTED_ORDERS) as version:
        for table in (rows, files):
            versioned = table.withColumn("run", lit(version.number))
            versioned.write.mode("append").partitionBy("part").parquet(version.folder)
    return version.folder


def _check_no_lost_orders(
    lines: DataFrame, changed_files: DataFrame, path: str
) -> None:
    if changed_files.isEmpty():
        return

    def filter_to_changed_files(df: DataFrame) -> DataFrame:
        return lookup_join(df, changed_files, "file_name", "left_semi")

    columns = ["file_name", *ORDER_COLUMNS]
    existing = filter_to_changed_files(
        stored.read_ingested_orders(lines.sparkSession, path)
    )
    incoming = deliveries.validate_lines(
        filter_to_changed_files(lines), deliveries.ORDER_FILES
    )
    accepted = incoming.filter(col("status") == deliveries.ACCEPTED)
    if (
        missing_order := existing.select(columns)
        .exceptAll(accepted.select(columns))
        .first()
    ):
        raise ValueError(
            f"{missing_order.file_name} no longer holds orders that were accepted from it; "
            "deliver it under a new name, or allow replacing"
        )


def ingest_labels(lines: DataFrame, path: str) -> str:
    """Store one label per customer, quarantine the other lines and return the folder.

    Conflicting labels can span files, so each run takes all files and replaces the previous result.
    """
    validated = checkpoint(deliveries.validate_lines(lines, deliveries.LABEL_FILES))
    labels, quarantined = deliveries.reconcile_labels(validated)
    tables = {"labels": labels, "quarantine": quarantined}
    return write_report(lines.sparkSession, path, tables, stored.INGESTED_LABELS)


def publish_history(
    orders: DataFrame, path: str, start: date = windows.HISTORY_START
) -> str:
    """Write the orders since ``start`` with string ids, partitioned by month; return the folder.

    Months present in ``orders`` replace their previous version; other months are unchanged.
    """
    cleaned = windows.cast_ids_to_string(
        windows.orders_since(orders, start)
    ).withColumn("year_month", dates.year_month(col("order_date")))
    # Rebalance for even file sizes: large months are split and fragmented ones are coalesced.
    rebalanced = cleaned.hint("rebalance", "year_month")
    with new_version(orders.sparkSession, path, stored.MONTHLY_HISTORY) as version:
        rebalanced.write.partitionBy("year_month").parquet(version.folder)
    return version.folder


def export_history(orders: DataFrame, path: str) -> str:
    """Write orders as gzip CSV files readable by ``read_orders``, and return the folder."""
    with new_version(orders.sparkSession, path) as version:
        write_csv(ensure_min_parallelism(orders), version.folder, compression="gzip")
    return version.folder
