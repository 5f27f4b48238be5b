"""Schemas for the retail tables and their feeds. A table's first column is its key."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()

# Monetary values are always decimals, so sums don't depend on how rows are partitioned.
MONEY = DecimalType(18, 2)
DECIMAL_28_1 = DecimalType(28, 1)
DECIMAL_28_2 = DecimalType(28, 2)
DECIMAL_28_3 = DecimalType(28, 3)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts` followed by `columns`, preserving order."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns typed as strings, for unvalidated data."""
    return build_schema(**dict.fromkeys(schema.names, STRING))


def get_columns_of_type(schema: StructType, dtype: type[DataType]) -> list[str]:
    """Return the names of the columns whose data type is an instance of `dtype`."""
    return [field.name for field in schema if isinstance(field.dataType, dtype)]


TRANSACTIONS = build_schema(
    transaction_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    transaction_date=DATE,
    quantity=INT,
    unit_price=MONEY,
    revenue=MONEY,
    country=STRING,
    channel=STRING,
)

CUSTOMERS = build_schema(
    customer_id=STRING,
    country=STRING,
    signup_date=DATE,
    age_group=STRING,
    gender=STRING,
    email_opt_in=INT,
)

PRODUCTS = build_schema(
    product_id=STRING, product_name=STRING, category=STRING, unit_price=MONEY
)

ORDER_LINES = build_schema(
    order_id=LONG,
    line_no=INT,
    customer_id=STRING,
    product_id=STRING,
    ordered_at=TIMESTAMP_NTZ,
    units=INT,
    price=DecimalType(18, 4),
    is_return=BOOLEAN,
    channel=STRING,
)

MESSAGE = build_schema(message_id=LONG, sent_at=TIMESTAMP_NTZ)
TRANSACTION_FEED = build_schema(MESSAGE, TRANSACTIONS)
CUSTOMER_FEED = build_schema(MESSAGE, CUSTOMERS, erased=BOOLEAN)

# Columns holding the parse error and the raw text of a malformed CSV record.
FAULT_COLUMN = "fault"
RAW_RECORD_COLUMN = "raw_record"

RETAIL_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
}

CUSTOMER_TOTALS = build_schema(
    customer_id=STRING,
    frequency=LONG,
    returns=LONG,
    monetary=DECIMAL_28_2,
    last_purchase_date=DATE,
    first_purchase_date=DATE,
)

RFM_METRICS = build_schema(
    customer_id=STRING,
    country=STRING,
    age_group=STRING,
    email_opt_in=INT,
    recency_days=INT,
    frequency=LONG,
    monetary=DECIMAL_28_2,
    avg_order_value=DECIMAL_28_2,
    return_rate_pct=DECIMAL_28_1,
    last_purchase_date=DATE,
    first_purchase_date=DATE,
)
