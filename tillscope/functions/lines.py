"""Column expressions for classifying transaction lines and computing their revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_format, lit, trunc, when


def is_sale() -> Column:
    """Return whether the line is a sale (positive quantity), regardless of revenue."""
    return col("quantity") > 0


def is_return() -> Column:
    """Return whether the line is a return (negative quantity)."""
    return col("quantity") < 0


def has_transaction_date() -> Column:
    """Return whether the line has a transaction date."""
    return col("transaction_date").isNotNull()


def is_blank(column: str) -> Column:
    """Return whether the column is null or empty. Whitespace does not count as blank."""
    return coalesce(column, lit("")) == ""


def line_class() -> Column:
    """Classify the line as `sale`, `return` or `zero`."""
    return when(is_sale(), "sale").when(is_return(), "return").otherwise("zero")


def sale_revenue() -> Column:
    """Return the stored revenue for sales, else 0. It is based on unrounded prices, so never recompute it."""
    return when(is_sale(), col("revenue")).otherwise(0)


def month_start() -> Column:
    """Truncate the transaction date to the month, a cheaper grouping key than the month label."""
    return trunc("transaction_date", "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return date_format(date_col, "yyyy-MM")
