"""Builders for the small synthetic rows used as test data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.frames import create_small_dataframe
from tillscope.sources import schemas

AS_OF = date(2025, 1, 1)

BUYERS_SCHEMA = schemas.build_schema(
    customer_id=schemas.STRING,
    country=schemas.STRING,
    recency_days=schemas.INT,
    frequency=schemas.LONG,
    monetary=schemas.DECIMAL_28_2,
    avg_order_value=schemas.DECIMAL_28_2,
    return_rate_pct=schemas.DECIMAL_28_1,
)


def to_money(amount: object) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def line(
    key,
    customer="C1",
    on="2024-06-01",
    quantity=1,
    revenue=10,
    product="P1",
    price=10,
    country="Norland",
    channel="Web",
) -> tuple:
    return (
        key,
        customer,
        product,
        day(on),
        quantity,
        to_money(price),
        to_money(revenue),
        country,
        channel,
    )


def customer(key, country="Norland", age="25-34", gender="F", opt_in=1) -> tuple:
    return key, country, date(2021, 1, 1), age, gender, opt_in


def product(key, category="Kitchen", name="Mug") -> tuple:
    return key, name, category, to_money(5)


def make_feed_row(message_id: int, minute: int, payload: tuple) -> tuple:
    """Build a feed row with a timestamp `minute` minutes after the start of 2025."""
    return message_id, datetime(2025, 1, 1) + timedelta(minutes=minute), *payload


def erasure(key) -> tuple:
    return key, None, None, None, None, None, True


def make_buyer(
    key, recency=10, frequency=1, monetary=10, country="Norland", returns=0
) -> tuple:
    total_spend = to_money(monetary)
    return (
        key,
        country,
        recency,
        frequency,
        total_spend,
        to_money(total_spend / frequency),
        Decimal(returns),
    )


def as_text(row: tuple) -> tuple:
    return tuple(None if value is None else str(value) for value in row)


class DataFrameFactory:
    """Creates DataFrames from test rows using the matching schema."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def of(self, rows, **columns) -> DataFrame:
        return create_small_dataframe(self.spark, rows, schemas.build_schema(**columns))

    def lines(self, rows) -> DataFrame:
        return create_small_dataframe(self.spark, rows, schemas.TRANSACTIONS)

    def customers(self, rows) -> DataFrame:
        return create_small_dataframe(self.spark, rows, schemas.CUSTOMERS)

    def products(self, rows) -> DataFrame:
        return create_small_dataframe(self.spark, rows, schemas.PRODUCTS)

    def feed(self, rows) -> DataFrame:
        return create_small_dataframe(self.spark, rows, schemas.TRANSACTION_FEED)

    def customer_feed(self, rows) -> DataFrame:
        return create_small_dataframe(self.spark, rows, schemas.CUSTOMER_FEED)

    def buyers(self, rows) -> DataFrame:
        return create_small_dataframe(self.spark, rows, BUYERS_SCHEMA)

    def extract(self, name: str, rows) -> DataFrame:
        return create_small_dataframe(
            self.spark,
            map(as_text, rows),
            schemas.to_string_schema(schemas.RETAIL_SCHEMAS[name]),
        )


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them."""
    return [tuple(row) for row in rows.collect()]


def collect_by_key(rows: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the first column, using tuples for multiple columns."""
    collected = rows.select(rows.columns[0], *columns).collect()
    assert len({row[0] for row in collected}) == len(collected), "a key occurs twice"
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }
