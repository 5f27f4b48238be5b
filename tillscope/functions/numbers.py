"""Sums, ratios and shares. Rounding is done on decimals using HALF_UP (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide
from pyspark.sql.types import DecimalType

from tillscope.sources.schemas import get_columns_of_type

# Precision is low enough that, when dividing by a count, Spark keeps 16 decimal places before rounding.
_DIVIDEND_TYPE = DecimalType(24, 2)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def ratio(dividend: Column | str, divisor: Column | str, places: int) -> Column:
    """Divide two counts or amounts and round to `places` decimals; null if the divisor is 0."""
    quotient = try_divide(
        _to_column(dividend).cast(_DIVIDEND_TYPE), _to_column(divisor)
    )
    return F.round(quotient, places).cast(DecimalType(28, places))


def mean(value: Column | str, places: int) -> Column:
    """Return the mean of the non-null values. Unlike `avg` on decimals, this rounds only once."""
    return ratio(F.sum(value), count(value), places)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, to one decimal place; null if `whole` is 0."""
    return ratio(_to_column(part) * 100, whole, 1)


def share(part: Column | str, whole: Column | str) -> Column:
    """Return `part / whole` as an unrounded double; null if `whole` is 0."""
    return try_divide(_to_column(part).cast("double"), _to_column(whole).cast("double"))


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double, for tools that expect floating-point values."""
    decimal_cols = get_columns_of_type(rows.schema, DecimalType)
    return rows.withColumns({name: col(name).cast("double") for name in decimal_cols})
