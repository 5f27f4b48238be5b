"""Registry of the predefined analyses, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.queries import (
    charts,
    clustering,
    learning,
    live,
    maintenance,
    reporting,
    runs,
    segmentation,
)

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        reporting,
        segmentation,
        clustering,
        charts,
        learning,
        maintenance,
        runs,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
