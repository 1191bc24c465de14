"""Tests for CSV parsing, ingestion and export. The malformed lines are synthetic."""

import csv
import gzip
import io
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from secondbite.cluster import create_small_dataframe
from secondbite.functions import csv_fields
from secondbite.operators import deliveries
from secondbite.operators.windows import cast_ids_to_string
from secondbite.plans import ingest
from secondbite.queries import files as queries
from secondbite.queries.labels_sql import ACTIVE_CUSTOMER_LABELS
from secondbite.schema import LABEL, LABELS, ORDER_COLUMNS
from tests.support import assert_same_rows, create_csv_lines_df, order, run_sql

HEADER = ",".join(ORDER_COLUMNS)
ORDER_LINE_SUFFIX = ",2017-01-05,12,1,0,0,0,10,1,1,1,7,5"


def make_order_line(**overrides):
    return ",".join(map(str, order("a", "2017-01-05", **overrides).values()))


def split(spark, lines):
    lines_df = create_small_dataframe(
        spark, enumerate(lines), "number int, text string"
    )
    fields = transform(csv_fields.split_record(col("text")), csv_fields.unquote)
    return [row[1] for row in sorted(lines_df.select("number", fields).collect())]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a", \\\né\U0001f355', max_size=5), min_size=1), min_size=20
    )
)
def test_split_round_trips_csv_writer_output(spark, records):
    lines = []
    for index, record in enumerate(records):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=[csv.QUOTE_MINIMAL, csv.QUOTE_ALL][index % 2]
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))

    assert split(spark, lines) == [
        [field or None for field in record] for record in records
    ]


def test_long_fields_are_not_truncated(spark):
    long_field = 'say "hi", ' * 50_000

    assert split(spark, ['a,"' + long_field.replace('"', '""') + '"']) == [
        ["a", long_field]
    ]


def test_validation_assigns_first_matching_status(spark):
    cases = {
        "accepted": [
            make_order_line(),
            make_order_line(
                order_hour="007", customer_order_rank="3.0", is_failed="1.0"
            ),
            make_order_line(
                order_hour='""', amount_paid="-0.25", order_date="2016-02-29"
            ),
            '"a,""b"""' + ORDER_LINE_SUFFIX,
        ],
        "blank": [None, ""],
        "bad_shape": [
            " ",
            make_order_line() + ",",
            *(customer + ORDER_LINE_SUFFIX for customer in ('"a', 'a"b', '"a" ')),
        ],
        "missing": [
            ORDER_LINE_SUFFIX,
            '""' + ORDER_LINE_SUFFIX,
            make_order_line(is_failed="", order_hour="99"),
        ],
        "bad_value": [
            HEADER,
            *(
                make_order_line(order_date=day)
                for day in ("2017-02-29", "2017-1-05", "0000-01-01", "2017")
            ),
            *(
                make_order_line(order_hour=hour)
                for hour in ("24", "-1", "1.5", " 1", '"1\n"')
            ),
            *(
                make_order_line(customer_order_rank=rank)
                for rank in ("0", "2147483648")
            ),
            *(
                make_order_line(amount_paid=amount)
                for amount in ("1e3", "+1", ".5", "NaN")
            ),
        ],
    }
    files = {status: [HEADER, *lines] for status, lines in cases.items()}
    files["bad_header"] = [
        HEADER.replace("city_id", "City_id"),
        make_order_line(),
        "short",
    ]
    validated_rows = deliveries.validate_lines(
        create_csv_lines_df(spark, files), deliveries.ORDER_FILES
    ).collect()

    assert len(validated_rows) == sum(len(lines) - 1 for lines in files.values())
    assert [
        row.line_text for row in validated_rows if row.status != row.file_name
    ] == []


def test_holdout_export_contains_exactly_the_sampled_customers(
    spark, awkward_folder, large_data_plans
):
    export = queries.holdout_split_export(spark, awkward_folder).toArrow()
    export_pdf = export.to_pandas()
    holdout_counts = Counter(export_pdf[export_pdf.held_out][LABEL])
    class_counts = Counter(export_pdf[LABEL])

    assert_same_rows(
        export.select(LABELS.names), run_sql(awkward_folder, ACTIVE_CUSTOMER_LABELS)
    )
    assert holdout_counts.total() == -(-len(export_pdf) // 20)
    assert (
        abs(
            holdout_counts[1]
            - class_counts[1] * holdout_counts.total() / len(export_pdf)
        )
        < 1
    )
    assert list(export_pdf.exported_orders) == list(
        export_pdf.n_orders * export_pdf.held_out
    )
    assert list(export_pdf.exported_labels) == list(export_pdf.held_out.astype(int))
