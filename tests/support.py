"""Test helpers for building small inputs, overriding Spark config and comparing results."""

from contextlib import contextmanager
from datetime import date

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from secondbite.cluster import create_small_dataframe
from secondbite.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from secondbite.schema import CSV_LINES, LABELS, ORDERS
from secondbite.sources.tables import TABLE_SCHEMAS, table_path

# Force small inputs to use the query plans for hot keys and for tables too large to broadcast.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: 10,
    BROADCAST_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def override_spark_conf(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def order(customer, day, **overrides):
    """Build a default successful order as a dict in column order, applying any overrides."""
    return {
        "customer_id": customer,
        "order_date": date.fromisoformat(day),
        "order_hour": 12,
        "customer_order_rank": 1,
        "is_failed": 0,
        "voucher_amount": 0.0,
        "delivery_fee": 0.0,
        "amount_paid": 10.0,
        "restaurant_id": 1,
        "city_id": 1,
        "payment_id": "1",
        "platform_id": "7",
        "transmission_id": "5",
    } | overrides


def create_orders_df(spark, rows):
    return create_small_dataframe(spark, [row.values() for row in rows], ORDERS)


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, LABELS)


def make_line_records(lines_by_file):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def create_csv_lines_df(spark, lines_by_file):
    return create_small_dataframe(
        spark, [line.values() for line in make_line_records(lines_by_file)], CSV_LINES
    )


def write_parquet(path, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def collect_by_key(df, key="customer_id"):
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(folder, sql, **tables):
    """Run DuckDB SQL against the tables in a data folder and any additional Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _get_sorted_columns(actual), _get_sorted_columns(expected)
    ):
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            values = [
                column.fill_null(0).to_numpy() for column in (actual_col, expected_col)
            ]
            np.testing.assert_allclose(
                *values, rtol=1e-9, atol=1e-10, equal_nan=False, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _get_column_types(table):
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _get_sorted_columns(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return [column.combine_chunks() for column in sorted_table.columns]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def log_loss(labels, probabilities, weights=None):
    true_class_probs = np.where(
        np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
    )
    return np.average(-np.log(true_class_probs), weights=weights)


def with_scan_counter(df):
    """Return an instrumented ``df`` and a function that reports rows read as a number of full scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count
