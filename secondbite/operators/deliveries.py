"""Line-level validation of incoming CSV files, so that every line is accounted for.

The input has columns ``file_name``, ``line_no`` and ``line_text``. Line 1 of each file is its
header. Columns are resolved by name, so files may differ in column order and have extra columns.
Each remaining line is assigned the first matching ``status`` in ``STATUSES``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from secondbite.cluster import checkpoint, ensure_min_parallelism
from secondbite.functions import csv_fields
from secondbite.operators.skew import lookup_join
from secondbite.schema import AMOUNT_COLUMNS, LABEL, ORDER_COLUMNS

ACCEPTED = "accepted"
BLANK = "blank"
STATUSES = (BLANK, "bad_header", "bad_shape", "missing", "bad_value", ACCEPTED)


@dataclass(frozen=True)
class FileFormat:
    """CSV file schema: expected columns, non-nullable columns and parsers for typed columns."""

    columns: Sequence[str]
    required: Sequence[str]
    readers: Mapping[str, Callable[[Column], Column]]


ORDER_FILES = FileFormat(
    columns=ORDER_COLUMNS,
    required=("customer_id", "order_date", "is_failed"),
    readers={
        "order_date": csv_fields.parse_strict_date,
        "order_hour": partial(csv_fields.parse_strict_int, lowest=0, highest=23),
        "customer_order_rank": partial(csv_fields.parse_strict_int, lowest=1),
        "is_failed": partial(csv_fields.parse_strict_int, lowest=0, highest=1),
        **dict.fromkeys(AMOUNT_COLUMNS, csv_fields.parse_strict_amount),
    },
)

LABEL_FILES = FileFormat(
    columns=("customer_id", LABEL),
    required=("customer_id", LABEL),
    readers={LABEL: csv_fields.parse_strict_flag},
)


def validate_lines(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return the data lines with their parsed values and validation ``status``."""
    columns = file_format.columns
    parsers = file_format.readers
    data_lines = ensure_min_parallelism(lines.filter("line_no != 1"))
    selected_fields = transform(
        "places", lambda index: csv_fields.unquote(get("fields", index))
    )
    raw_df = (
        lookup_join(
            data_lines, checkpoint(_parse_headers(lines, columns)), "file_name", "left"
        )
        .withColumn("fields", csv_fields.split_record(col("line_text")))
        .withColumn("texts", selected_fields)
        .selectExpr(
            *lines.columns,
            "width",
            "fields IS NOT NULL AND size(fields) = width AS well_shaped",
            *[f"get(texts, {index}) AS {name}" for index, name in enumerate(columns)],
        )
    )
    parsed_df = raw_df.withColumns(
        {f"typed_{name}": parse(col(name)) for name, parse in parsers.items()}
    )

    missing_checks = [isnull(name) for name in file_format.required]
    parse_error_checks = [isnotnull(name) & isnull(f"typed_{name}") for name in parsers]
    status = (
        when(isnull("line_text") | (col("line_text") == ""), BLANK)
        .when(isnull("width"), "bad_header")
        .when(~col("well_shaped"), "bad_shape")
        .when(reduce(or_, missing_checks), "missing")
        .when(reduce(or_, parse_error_checks), "bad_value")
        .otherwise(ACCEPTED)
    )
    value_exprs = [
        f"typed_{name} AS {name}" if name in parsers else name for name in columns
    ]
    return parsed_df.withColumn("status", status).selectExpr(
        *lines.columns, *value_exprs, "status"
    )


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the field count and column indices of files whose header lists each column once."""
    header_names = transform(
        csv_fields.split_record(col("line_text")), csv_fields.unquote
    )
    return (
        lines.filter("line_no = 1")
        .groupBy("file_name")
        .agg(any_value(header_names).alias("names"))
        .withColumn("wanted", lit(list(columns)))
        .filter(
            "forall(wanted, name -> size(array_remove(names, name)) = size(names) - 1)"
        )
        .selectExpr(
            "file_name",
            "size(names) AS width",
            "transform(wanted, name -> int(array_position(names, name)) - 1) AS places",
        )
    )


def audit_files(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Count each file's data lines, in total and by status. Header-only files get zero counts."""
    statuses = validate_lines(lines, file_format).select("file_name", "status")
    headers = lines.filter("line_no = 1").select("file_name")
    return (
        statuses.unionByName(headers, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("status").alias("n_lines"),
            *[
                count_if(col("status") == status).alias(f"n_{status}")
                for status in STATUSES
            ],
        )
    )


def reconcile_labels(validated_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one label per customer with consistent labels, and the rejected lines.

    Each rejected line has a ``reason``: its status, or ``contradiction`` if the customer has
    conflicting labels. ``validated_lines`` is read several times.
    """
    accepted_lines = validated_lines.filter(col("status") == ACCEPTED)
    customer_labels = checkpoint(
        accepted_lines.groupBy("customer_id").agg(
            F.max(LABEL).alias(LABEL),
            count("*").alias("n_lines"),
            (F.min(LABEL) == F.max(LABEL)).alias("agreed"),
        )
    )
    conflicting_ids = customer_labels.filter(~col("agreed")).select("customer_id")
    conflicting_lines = lookup_join(
        accepted_lines, conflicting_ids, "customer_id", "left_semi"
    )
    rejected_lines = (
        validated_lines.filter(~col("status").isin(ACCEPTED, BLANK))
        .unionByName(conflicting_lines.withColumn("status", lit("contradiction")))
        .select("file_name", "line_no", "line_text", col("status").alias("reason"))
    )
    return customer_labels.filter("agreed").drop("agreed"), rejected_lines
