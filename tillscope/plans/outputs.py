"""The output folder of an analysis: eight CSV reports, the JSON bundle and the stored tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DataType, StructType

from tillscope.functions.frames import union_with_label
from tillscope.operators.customer_table import SCORED_CUSTOMERS_SCHEMA
from tillscope.operators.dashboard import BUNDLE_SCHEMA
from tillscope.operators.features import FEATURE_PROFILE_SCHEMA
from tillscope.operators.quality import DATA_QUALITY_SCHEMA
from tillscope.operators.reports import (
    CATEGORY_REVENUE_SCHEMA,
    COUNTRY_SUMMARY_SCHEMA,
    MONTHLY_TREND_SCHEMA,
)
from tillscope.operators.segments import SEGMENT_SUMMARY_SCHEMA
from tillscope.session import run_concurrently
from tillscope.sources.files import Folder
from tillscope.sources.schemas import DECIMAL_28_2, LONG, RFM_METRICS
from tillscope.sources.store import Store
from tillscope.sources.text_formats import read_csv, read_json, write_csv, write_json


class ReportSpec(NamedTuple):
    """A report's schema and its optional revenue, line count and customer count column names."""

    schema: StructType
    revenue: str | None = None
    lines: str | None = None
    customers: str | None = None


BUSINESS_REPORTS = {
    "rfm_raw": ReportSpec(RFM_METRICS, "monetary", "frequency"),
    "category_revenue": ReportSpec(
        CATEGORY_REVENUE_SCHEMA,
        "gross_revenue",
        "total_transactions",
        "unique_customers",
    ),
    "monthly_trend": ReportSpec(
        MONTHLY_TREND_SCHEMA, "net_revenue", "transactions", "active_customers"
    ),
    "country_summary": ReportSpec(
        COUNTRY_SUMMARY_SCHEMA, "revenue", "transactions", "customers"
    ),
    "data_quality": ReportSpec(DATA_QUALITY_SCHEMA, lines="total_rows"),
}
SCORING_REPORTS = {
    "rfm_scored": ReportSpec(SCORED_CUSTOMERS_SCHEMA, "monetary"),
    "segments_summary": ReportSpec(SEGMENT_SUMMARY_SCHEMA, "total_revenue"),
    "feature_importance": ReportSpec(FEATURE_PROFILE_SCHEMA),
}
REPORTS = BUSINESS_REPORTS | SCORING_REPORTS


def _column_or_null(name: str | None, data_type: DataType) -> Column:
    return col(name) if name else lit(None).cast(data_type)


@dataclass(frozen=True)
class OutputFolder:
    """Reads and writes `<name>.csv`, `analytics.json` and `store` under one folder."""

    spark: SparkSession
    folder: str

    def store(self) -> Store:
        """Return the store holding the tables loaded by the analysis."""
        return Store(self.spark, f"{self.folder}/store")

    def write(self, **reports: DataFrame) -> None:
        """Write reports concurrently, overwriting existing output and preserving row order."""
        actions = [
            partial(
                write_csv,
                df.select(REPORTS[name].schema.names),
                f"{self.folder}/{name}.csv",
            )
            for name, df in reports.items()
        ]
        run_concurrently(self.spark, actions)

    def read(self, name: str) -> DataFrame:
        """Read a report with its declared schema. Raise `OSError` if it was partially written."""
        path = f"{self.folder}/{name}.csv"
        if Folder(self.spark, self.folder).has(f"{name}.csv/_temporary"):
            raise OSError(f"{path} is incomplete; rerun the stage that writes it")
        return read_csv(self.spark, path, REPORTS[name].schema)

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given reports concurrently and return them keyed by name."""
        actions = {name: partial(self.read, name) for name in names}
        return dict(
            zip(actions, run_concurrently(self.spark, actions.values()), strict=True)
        )

    def write_bundle(self, document: DataFrame) -> None:
        """Write the dashboard's JSON bundle, overwriting any existing one."""
        write_json(document, f"{self.folder}/analytics.json")

    def read_bundle(self) -> DataFrame:
        """Read the JSON bundle as a single nested row."""
        return read_json(self.spark, f"{self.folder}/analytics.json", BUNDLE_SCHEMA)

    def inventory(self) -> DataFrame:
        """Compute the row count and total revenue of all nine outputs from the written files."""
        amounts = {
            name: df.select(_column_or_null(REPORTS[name].revenue, DECIMAL_28_2))
            for name, df in self.read_all(REPORTS).items()
        }
        amounts["analytics"] = self.read_bundle().select("kpis.total_revenue")
        aggregations = [
            count("*").alias("row_count"),
            F.sum("amount").alias("revenue_total"),
        ]
        return union_with_label(
            {
                name: df.toDF("amount").agg(*aggregations)
                for name, df in amounts.items()
            },
            "output",
        )

    def business_digest(self) -> DataFrame:
        """Union the five saved business reports as key, customer count, line count and revenue."""

        def select_digest_columns(spec: ReportSpec, df: DataFrame) -> DataFrame:
            return df.select(
                col(spec.schema.names[0]).alias("row_key"),
                _column_or_null(spec.customers, LONG).alias("customers"),
                _column_or_null(spec.lines, LONG).alias("line_count"),
                _column_or_null(spec.revenue, DECIMAL_28_2).alias("revenue"),
            )

        reports = self.read_all(BUSINESS_REPORTS)
        return union_with_label(
            {
                name: select_digest_columns(REPORTS[name], df)
                for name, df in reports.items()
            },
            "report",
        )
