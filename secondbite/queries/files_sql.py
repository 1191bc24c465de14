"""DuckDB SQL for the ingestion, audit and export queries."""

from collections.abc import Sequence

from secondbite.schema import AMOUNT_COLUMNS, ORDER_COLUMNS

_FIELD = '"(?:[^"]|"")*"|[^",\\r\\n]*'


def _validated_lines(
    table: str, columns: Sequence[str], missing: str, valid: Sequence[str]
) -> str:
    """Return SQL that parses each data line of ``table`` into string fields and a ``status``."""
    header_check = " AND ".join(
        f"len(list_filter(names, lambda name: name = '{column}')) = 1"
        for column in columns
    )
    field_exprs = ", ".join(
        f"fields[list_position(names, '{column}')] AS {column}" for column in columns
    )
    return f"""(
        WITH records AS (
            SELECT *, CASE WHEN regexp_full_match(line_text, '({_FIELD})(,({_FIELD}))*') THEN
                list_transform(
                    regexp_extract_all(line_text || ',', '({_FIELD}),', 1),
                    lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''))
                END AS fields
            FROM {table}),
        headers AS (
            SELECT file_name, fields AS names FROM records WHERE line_no = 1 AND {header_check}),
        texts AS (
            SELECT file_name, line_no, line_text, names, fields, {field_exprs}
            FROM records LEFT JOIN headers USING (file_name) WHERE line_no > 1)
        SELECT *, CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                       WHEN names IS NULL THEN 'bad_header'
                       WHEN fields IS NULL OR len(fields) <> len(names) THEN 'bad_shape'
                       WHEN {missing} THEN 'missing'
                       WHEN NOT ({" AND ".join(valid)}) THEN 'bad_value'
                       ELSE 'accepted' END AS status
        FROM texts)"""


def _is_integer_between(column: str, lowest: int, highest: int) -> str:
    return f"""regexp_full_match({column}, '[0-9]+(\\.0)?')
        AND TRY_CAST({column} AS DOUBLE) BETWEEN {lowest} AND {highest}"""


def _audit(table: str, validated_lines: str) -> str:
    statuses = ("blank", "bad_header", "bad_shape", "missing", "bad_value", "accepted")
    counts = ", ".join(
        f"count(*) FILTER (status = '{name}') AS n_{name}" for name in statuses
    )
    return f"""
        SELECT file_name, count(status) AS n_lines, {counts}
        FROM (SELECT DISTINCT file_name FROM {table}) LEFT JOIN {validated_lines} USING (file_name)
        GROUP BY file_name"""


_ORDER_LINES = _validated_lines(
    "order_csv_lines",
    ORDER_COLUMNS,
    missing="customer_id IS NULL OR order_date IS NULL OR is_failed IS NULL",
    valid=[
        "len(order_date) = 10",
        "TRY_CAST(order_date AS DATE)::VARCHAR IS NOT DISTINCT FROM order_date",
        _is_integer_between("order_hour", 0, 23),
        _is_integer_between("customer_order_rank", 1, 2**31 - 1),
        _is_integer_between("is_failed", 0, 1),
        *[
            f"regexp_full_match({amount}, '-?[0-9]+(\\.[0-9]+)?')"
            for amount in AMOUNT_COLUMNS
        ],
    ],
)

_LABEL_LINES = _validated_lines(
    "label_csv_lines",
    ["customer_id", "is_returning_customer"],
    missing="customer_id IS NULL OR is_returning_customer IS NULL",
    valid=["is_returning_customer IN ('0', '1')"],
)

INGEST_ORDER_FILES = f"""
    SELECT file_name, line_no, customer_id, TRY_CAST(order_date AS DATE) AS order_date,
           TRY_CAST(order_hour AS INTEGER) AS order_hour,
           TRY_CAST(customer_order_rank AS INTEGER) AS customer_order_rank,
           TRY_CAST(is_failed AS INTEGER) AS is_failed,
           {", ".join(f"TRY_CAST({amount} AS DOUBLE) AS {amount}" for amount in AMOUNT_COLUMNS)},
           restaurant_id, city_id, payment_id, platform_id, transmission_id
    FROM {_ORDER_LINES} WHERE status = 'accepted'"""

ORDER_FILE_AUDIT = _audit("order_csv_lines", _ORDER_LINES)

INGEST_LABEL_FILES = f"""
    SELECT customer_id, min(is_returning_customer)::INTEGER AS is_returning_customer,
           count(*) AS n_lines
    FROM {_LABEL_LINES} lines WHERE status = 'accepted'
    GROUP BY customer_id HAVING count(DISTINCT lines.is_returning_customer) = 1"""

LABEL_FILE_AUDIT = _audit("label_csv_lines", _LABEL_LINES)

ORDER_HISTORY_CSV_ROUNDTRIP = """
    SELECT * REPLACE (restaurant_id::VARCHAR AS restaurant_id, city_id::VARCHAR AS city_id)
    FROM food_orders"""

PUBLISH_ORDER_HISTORY = f"""
    SELECT *, strftime(order_date, '%Y-%m') AS year_month
    FROM ({ORDER_HISTORY_CSV_ROUNDTRIP}) WHERE order_date >= DATE '2015-03-01'"""
