"""Format codes and numbers as display strings. Null numbers stay null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    create_map,
    lit,
    try_element_at,
)


def translate(key: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Look up a string column in `mapping`, falling back to `default` for missing keys."""
    if not mapping:
        return lit(default)
    lookup_map = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return coalesce(try_element_at(lookup_map, key), lit(default))


def _format_number(value: Column | str, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))


def grouped(value: Column | str) -> Column:
    """Format with thousands separators and no trailing zeros, e.g. `1,234.5`."""
    return _format_number(value, "#,##0.##")


def dollars(value: Column | str, places: int = 0) -> Column:
    """Format as `$1,235` or `$-12`. Rounds HALF_UP, whereas `format_number` alone uses HALF_EVEN."""
    return concat(lit("$"), grouped(F.round(value, places)))


def format_with_unit(value: Column | str, unit: str) -> Column:
    """Format without thousands separators or trailing zeros and append `unit`, e.g. `12 orders`."""
    return concat(_format_number(value, "0.##"), lit(unit))
