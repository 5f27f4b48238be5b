"""Access to Parquet source tables stored at `<folder>/<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillscope.session import run_concurrently
from tillscope.sources import schemas
from tillscope.sources.text_formats import write_csv

EXTRACT_FILES = {
    "transactions": "transaction_extract",
    "customers": "customer_extract",
    "products": "product_extract",
}


@dataclass(frozen=True)
class Dataset:
    """Reads source tables on demand, so only the tables a job uses need to exist."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, inferring its schema from the files if `schema` is omitted."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @property
    def transactions(self) -> DataFrame:
        """The fact table: one row per line item, with negative quantities for returns."""
        return self.read("retail_transactions", schemas.TRANSACTIONS)

    @property
    def customers(self) -> DataFrame:
        """The customer dimension table."""
        return self.read("retail_customers", schemas.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        """The product dimension table."""
        return self.read("retail_products", schemas.PRODUCTS)

    @property
    def order_lines(self) -> DataFrame:
        """Line items from the order system that are not yet loaded into the fact table."""
        return self.read("order_lines", schemas.ORDER_LINES)

    @property
    def transaction_feed(self) -> DataFrame:
        """The transaction change feed: one complete new, late or corrected line per message."""
        return self.read("transaction_feed", schemas.TRANSACTION_FEED)

    @property
    def customer_feed(self) -> DataFrame:
        """The customer change feed: one sign-up, update or erasure per message."""
        return self.read("customer_feed", schemas.CUSTOMER_FEED)

    def retail_tables(self) -> dict[str, DataFrame]:
        """Return the transactions, customers and products tables, keyed by name."""
        return {
            name: self.read(f"retail_{name}", schema)
            for name, schema in schemas.RETAIL_SCHEMAS.items()
        }

    def extract(self, name: str) -> DataFrame:
        """Read the raw `transactions`, `customers` or `products` extract as string columns."""
        return self.read(
            EXTRACT_FILES[name], schemas.to_string_schema(schemas.RETAIL_SCHEMAS[name])
        )

    def extracts(self) -> dict[str, DataFrame]:
        """Return the three raw extracts, keyed by table name."""
        return {name: self.extract(name) for name in EXTRACT_FILES}

    def export_csv(self, output_dir: str) -> None:
        """Write the three retail tables to `<output_dir>/<name>.csv` as input for the analysis."""
        write_actions = [
            partial(write_csv, df, f"{output_dir}/{name}.csv")
            for name, df in self.retail_tables().items()
        ]
        run_concurrently(self.spark, write_actions)
