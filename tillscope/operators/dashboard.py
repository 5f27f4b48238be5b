"""Dashboard data: headline KPIs, chart feeds and the document that bundles them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tillscope.functions.formatting import dollars, grouped, translate, format_with_unit
from tillscope.functions.numbers import mean, percent, ratio, total
from tillscope.operators.ranking import customer_value_order, with_position
from tillscope.operators.segments import AT_RISK_SEGMENTS
from tillscope.sources.schemas import (
    DECIMAL_28_2,
    INT,
    LONG,
    DECIMAL_28_1,
    STRING,
    build_schema,
)

SCATTER_POINTS = 200
# Monetary value per pixel of bubble radius. The radius is clamped to at least MIN_RADIUS.
VALUE_PER_PIXEL = 400
MIN_RADIUS = 3.0

# Badge style for each segment in the segment table. Unlisted segments use FALLBACK_BADGE.
BADGES = {
    "Champion": "champion",
    "Loyal Customer": "loyal",
    "New Customer": "new",
    "At Risk": "risk",
    "Cannot Lose Them": "risk",
}
FALLBACK_BADGE = "other"

KPIS_SCHEMA = build_schema(
    total_revenue=DECIMAL_28_2,
    total_customers=LONG,
    avg_order_value=DECIMAL_28_2,
    avg_frequency=DECIMAL_28_1,
    avg_recency_days=DECIMAL_28_1,
    champion_count=LONG,
    at_risk_count=LONG,
    at_risk_pct=DECIMAL_28_1,
    data_quality_score=DECIMAL_28_1,
)


class ChartFeed(NamedTuple):
    """A chart's schema, field-to-report-column mapping and ascending SQL sort keys."""

    schema: StructType
    renamed_from: Mapping[str, str]
    sort_keys: tuple[str, ...]

    def fields(self) -> list[Column]:
        """Return the report columns aliased to the feed's field names."""
        return [
            col(self.renamed_from.get(name, name)).alias(name)
            for name in self.schema.names
        ]

    def rows(self, report: DataFrame) -> DataFrame:
        """Sort `report` and select the feed's fields as a standalone table."""
        return report.orderBy(*map(expr, self.sort_keys)).select(self.fields())


CHART_FEEDS = {
    "segments": ChartFeed(
        build_schema(
            segment=STRING,
            count=LONG,
            pct=DECIMAL_28_1,
            avg_monetary=DECIMAL_28_2,
            total_revenue=DECIMAL_28_2,
            recommendation=STRING,
        ),
        {"count": "customer_count", "pct": "pct_of_customers"},
        ("-total_revenue", "segment"),
    ),
    "rfm_scatter": ChartFeed(
        build_schema(
            r=INT,
            f=INT,
            m=INT,
            segment=STRING,
            monetary=DECIMAL_28_2,
            customer_id=STRING,
        ),
        {},
        ("pos",),
    ),
    "monthly_trend": ChartFeed(
        build_schema(
            month=STRING, revenue=DECIMAL_28_2, customers=LONG, transactions=LONG
        ),
        {"revenue": "net_revenue", "customers": "active_customers"},
        ("month",),
    ),
    "category": ChartFeed(
        build_schema(
            category=STRING,
            revenue=DECIMAL_28_2,
            share_pct=DECIMAL_28_1,
            customers=LONG,
        ),
        {
            "revenue": "gross_revenue",
            "share_pct": "revenue_share_pct",
            "customers": "unique_customers",
        },
        ("-gross_revenue", "category"),
    ),
    "country": ChartFeed(
        build_schema(
            country=STRING,
            revenue=DECIMAL_28_2,
            customers=LONG,
            rev_per_customer=DECIMAL_28_2,
        ),
        {"rev_per_customer": "revenue_per_customer"},
        ("-revenue", "country"),
    ),
    "clusters": ChartFeed(
        build_schema(cluster=STRING, count=LONG, revenue=DECIMAL_28_2),
        {},
        ("-revenue", "cluster"),
    ),
}

BUNDLE_SCHEMA = build_schema(
    kpis=KPIS_SCHEMA,
    **{name: ArrayType(feed.schema) for name, feed in CHART_FEEDS.items()},
)


def compute_headline_kpis(segmented: DataFrame, quality: DataFrame) -> DataFrame:
    """Compute one `KPIS_SCHEMA` row from segmented customers and the `quality.data_quality` row.

    Average order value is total revenue divided by the number of sales, not a mean of per-customer
    averages. The quality score is the percentage of lines with a non-null customer id.
    """
    at_risk_count = count_if(col("segment").isin(*AT_RISK_SEGMENTS))
    kpis = segmented.agg(
        total("monetary").alias("total_revenue"),
        count("*").alias("total_customers"),
        ratio(F.sum("monetary"), F.sum("frequency"), 2).alias("avg_order_value"),
        mean("frequency", 1).alias("avg_frequency"),
        mean("recency_days", 1).alias("avg_recency_days"),
        count_if(col("segment") == "Champion").alias("champion_count"),
        at_risk_count.alias("at_risk_count"),
        percent(at_risk_count, count("*")).alias("at_risk_pct"),
    )
    score = quality.select(
        percent(col("total_rows") - col("null_customer_id"), "total_rows")
    )
    return kpis.withColumn("data_quality_score", score.scalar())


def build_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Build the six KPI cards at the top of the dashboard, numbered from 1."""
    # KPI column, label and formatter for each card, from left to right.
    cards = [
        ("total_revenue", "Total Revenue", dollars),
        ("total_customers", "Total Customers", grouped),
        ("avg_order_value", "Avg Order Value", lambda value: dollars(value, places=2)),
        (
            "avg_frequency",
            "Avg Purchases",
            lambda value: format_with_unit(value, " orders"),
        ),
        (
            "champion_count",
            "Champions",
            lambda value: format_with_unit(value, " customers"),
        ),
        ("at_risk_pct", "At Risk", lambda value: format_with_unit(value, "% of base")),
    ]
    rows = [
        struct(lit(card_no), lit(kpi), lit(label), formatter(kpi))
        for card_no, (kpi, label, formatter) in enumerate(cards, start=1)
    ]
    return kpis.select(inline(array(*rows))).toDF("card_no", "kpi", "label", "display")


def build_segment_details(summary: DataFrame) -> DataFrame:
    """Format the output of `segments.segment_summary` for the dashboard's segment table."""
    return summary.select(
        "segment",
        translate("segment", BADGES, FALLBACK_BADGE).alias("badge"),
        grouped("customer_count").alias("customers_text"),
        format_with_unit("pct_of_customers", "%").alias("pct_text"),
        "avg_recency_days",
        "avg_frequency",
        dollars("avg_monetary").alias("avg_monetary_text"),
        dollars("total_revenue").alias("total_revenue_text"),
        "recommendation",
    )


def scatter_sample(
    segmented: DataFrame, target_size: int = SCATTER_POINTS
) -> DataFrame:
    """Sample customers evenly by value rank, always returning fewer than `2 * target_size` rows."""
    scores = [col(f"{letter}_score").alias(letter) for letter in "rfm"]
    points = segmented.select(*scores, "segment", "monetary", "customer_id")
    step = max(segmented.count() // target_size, 1)
    sample = with_position(points, customer_value_order()).filter(
        col("pos") % step == 0
    )
    return sample.select("pos", *points.columns).orderBy("pos")


def build_bubble_series(sample: DataFrame) -> DataFrame:
    """Convert the scatter sample to numbered points per segment for the recency/frequency charts."""
    radius = greatest(col("monetary").cast("double") / VALUE_PER_PIXEL, lit(MIN_RADIUS))
    points = sample.select(
        "segment",
        (row_number().over(Window.partitionBy("segment").orderBy("pos")) - 1).alias(
            "point_no"
        ),
        col("m").alias("y"),
        radius.alias("radius"),
        col("r").alias("recency"),
        col("f").alias("frequency"),
    )
    charts = points.unpivot(["segment", "point_no", "y", "radius"], None, "chart", "x")
    return charts.select("chart", "segment", "point_no", "x", "y", "radius")


def build_bundle(kpis: DataFrame, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Build one `BUNDLE_SCHEMA` row from the KPIs and the source report for each of `CHART_FEEDS`.

    Only chart-sized summaries are nested. Rows that tie on a feed's sort keys keep their input
    order. For example, null and empty countries can tie after a CSV round trip.
    """

    def build_entries(name: str, feed: ChartFeed) -> DataFrame:
        sort_key = struct(*map(expr, feed.sort_keys), monotonically_increasing_id())
        entry = struct(sort_key.alias("place"), struct(feed.fields()).alias("row"))
        return reports[name].select(entry.alias(name))

    sections = [kpis.select(struct(KPIS_SCHEMA.names).alias("kpis"))]
    sections += [build_entries(name, feed) for name, feed in CHART_FEEDS.items()]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
    return combined.agg(
        first("kpis", ignorenulls=True).alias("kpis"),
        *[sort_array(collect_list(name))["row"].alias(name) for name in CHART_FEEDS],
    )


def flatten_bundle(bundle: DataFrame) -> DataFrame:
    """Flatten a bundle to one row per object field, for tools that do not support nested data."""

    def build_cell_sql(field: StructField) -> str:
        value_sql = f"entry.`{field.name}`"
        text_sql, number_sql = (
            (value_sql, "NULL") if field.dataType == STRING else ("NULL", value_sql)
        )
        return (
            f"struct(item, '{field.name}' AS field,"
            f" string({text_sql}) AS text_value, double({number_sql}) AS number_value)"
        )

    def build_section_sql(name: str, entries_sql: str, schema: StructType) -> str:
        cells_sql = ", ".join(map(build_cell_sql, schema))
        return f"'{name}', flatten(transform({entries_sql}, (entry, item) -> array({cells_sql})))"

    sections = [build_section_sql("kpis", "array(kpis)", KPIS_SCHEMA)]
    sections += [
        build_section_sql(name, name, feed.schema) for name, feed in CHART_FEEDS.items()
    ]
    by_section = bundle.selectExpr(
        f"explode(map({', '.join(sections)})) AS (section, cells)"
    )
    return by_section.select("section", inline("cells"))
