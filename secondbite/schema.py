"""Input table schemas and the column groups used by operators."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LABEL = "is_returning_customer"
PREDICTED_PROBABILITY = "is_returning_customer_probs"

REQUIRED_COLUMNS = ("customer_id", "order_date", "is_failed", LABEL)
AMOUNT_COLUMNS = ("voucher_amount", "delivery_fee", "amount_paid")
NUMERIC_COLUMNS = ("order_hour", "customer_order_rank", "is_failed", *AMOUNT_COLUMNS)
CATEGORICAL_COLUMNS = (
    "customer_id",
    "order_date",
    "restaurant_id",
    "city_id",
    "payment_id",
    "platform_id",
    "transmission_id",
)

# How an order is paid, placed and transmitted. Each channel's code is stored in `<channel>_id`.
CHANNELS = ("payment", "platform", "transmission")


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS = _struct(
    customer_id=StringType(),
    order_date=DateType(),
    order_hour=IntegerType(),
    customer_order_rank=IntegerType(),
    is_failed=IntegerType(),
    voucher_amount=DoubleType(),
    delivery_fee=DoubleType(),
    amount_paid=DoubleType(),
    restaurant_id=LongType(),
    city_id=LongType(),
    payment_id=StringType(),
    platform_id=StringType(),
    transmission_id=StringType(),
)
ORDER_COLUMNS = tuple(ORDERS.names)

# Order schema for CSV files, where numeric-looking IDs must remain strings.
TEXT_ID_ORDERS = _struct(
    **{
        field.name: StringType() if "_id" in field.name else field.dataType
        for field in ORDERS
    }
)

LABELS = _struct(customer_id=StringType(), is_returning_customer=IntegerType())

PREDICTIONS = StructType([*LABELS, StructField(PREDICTED_PROBABILITY, DoubleType())])

ORDER_FEED = StructType(
    [*_struct(message_id=LongType(), sent_at=TimestampType()), *ORDERS]
)

CSV_LINES = _struct(file_name=StringType(), line_no=LongType(), line_text=StringType())

SAVED_MODELS = _struct(
    model_month=StringType(), bias=DoubleType(), features=ArrayType(StringType())
)

MODEL_TREES = _struct(
    model_month=StringType(),
    round_no=IntegerType(),
    splits=ArrayType(_struct(feature=StringType(), border=DoubleType())),
    leaf_values=ArrayType(DoubleType()),
    leaf_weights=ArrayType(DoubleType()),
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )
