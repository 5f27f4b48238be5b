"""Parse numbers and dates from raw strings, more strictly than a cast does.

A cast accepts `2024-12` as a date and `1e3` as an amount. In an extract both indicate corrupt data,
so these functions return null for anything that does not match the expected format.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, when
from pyspark.sql.types import DateType, DecimalType, IntegerType, StructField


class DigitLimits(NamedTuple):
    """Maximum number of digits in an integer and in the integer part of an amount."""

    integer: int
    amount: int


# Any number within these limits fits its column type, even after rounding up.
EXTRACT_DIGIT_LIMITS = DigitLimits(integer=9, amount=15)
# The full width of the column types, for reloading previously exported tables.
COLUMN_DIGIT_LIMITS = DigitLimits(integer=10, amount=16)


def parse(field: StructField, limits: DigitLimits = EXTRACT_DIGIT_LIMITS) -> Column:
    """Parse the string column named by `field` into that field's type; null if malformed.

    Numbers may have a sign and surrounding spaces, and amounts are rounded to the column's scale.
    Dates must be valid and formatted exactly as `YYYY-MM-DD`. String fields are left unchanged.
    """
    patterns = {
        IntegerType: rf" *[+-]?[0-9]{{1,{limits.integer}}} *",
        DecimalType: rf" *[+-]?[0-9]{{1,{limits.amount}}}(\.[0-9]+)? *",
        DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }
    raw_col = col(field.name)
    pattern = patterns.get(type(field.dataType))
    if pattern is None:
        return raw_col
    return when(raw_col.rlike(rf"\A{pattern}\z"), raw_col.try_cast(field.dataType))
