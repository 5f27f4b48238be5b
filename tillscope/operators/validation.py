"""Validation of raw, all-string extracts against the retail schemas."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructType

from tillscope.functions.frames import union_with_label
from tillscope.functions.parsing import EXTRACT_DIGIT_LIMITS, DigitLimits, parse
from tillscope.operators.joins import join_dimension, semi_join, estimate_num_partitions
from tillscope.sources.schemas import (
    FAULT_COLUMN,
    RAW_RECORD_COLUMN,
    RETAIL_SCHEMAS,
    STRING,
    TRANSACTIONS,
    get_columns_of_type,
)
from tillscope.sources.scratch import materialize


def _select_raw_fields(extract: DataFrame, schema: StructType) -> DataFrame:
    return extract.select(schema.names).fillna("")


def _any_null(columns: list[Column]) -> Column:
    return reduce(lambda acc, column: acc | column.isNull(), columns, lit(False))


def cast_to_schema(
    extract: DataFrame, schema: StructType, digits: DigitLimits = EXTRACT_DIGIT_LIMITS
) -> DataFrame:
    """Cast the extract to `schema`. Unparseable values become null and null strings become empty."""
    raw_fields = _select_raw_fields(extract, schema)
    return raw_fields.select(
        [parse(field, digits).alias(field.name) for field in schema]
    )


def audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, rows with a null numeric value and duplicate keys per typed retail table."""

    def select_audit_columns(name: str) -> DataFrame:
        numeric_columns = [
            col(column)
            for column in get_columns_of_type(RETAIL_SCHEMAS[name], NumericType)
        ]
        key = col(RETAIL_SCHEMAS[name].names[0])
        return tables[name].select(
            key.alias("key"), _any_null(numeric_columns).alias("bad")
        )

    # Keys are mostly unique, so partial aggregation before the shuffle would only fill memory and spill.
    all_keys = union_with_label(
        {name: select_audit_columns(name) for name in tables}, "table_name"
    )
    key_counts = (
        all_keys.repartition(
            estimate_num_partitions(all_keys.sparkSession, all_keys.count()), "key"
        )
        .groupBy("table_name", "key")
        .agg(count("*").alias("rows"), count_if("bad").alias("bad"))
    )
    return key_counts.groupBy("table_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum("bad").alias("bad_number_rows"),
        count_if(col("rows") > 1).alias("repeated_keys"),
    )


def _deduplicate_with_counts(extract: DataFrame, schema: StructType) -> DataFrame:
    if RAW_RECORD_COLUMN not in extract.columns:
        extract = extract.withColumns(
            dict.fromkeys((FAULT_COLUMN, RAW_RECORD_COLUMN), lit(None).cast(STRING))
        )
    grouped = extract.fillna("", schema.names).groupBy(
        *schema.names, FAULT_COLUMN, RAW_RECORD_COLUMN
    )
    return grouped.agg(count("*").alias("source_rows"))


def find_duplicate_keys(extract: DataFrame, schema: StructType) -> DataFrame:
    """Return keys that appear on multiple rows. `versions` is 1 if the rows are exact duplicates."""
    return (
        _deduplicate_with_counts(extract, schema)
        .groupBy(col(schema.names[0]).alias("record_key"))
        .agg(F.sum("source_rows").alias("row_count"), count("*").alias("versions"))
        .filter("row_count > 1")
    )


def classify(extract: DataFrame, schema: StructType) -> DataFrame:
    """Return each distinct record's raw fields, `source_rows` and reject `reason` (null if valid).

    The reason is the CSV parse error in `FAULT_COLUMN`, or else the first of `missing_key`,
    `bad_number` and `repeated_key` that applies. All records that share a key are rejected, since
    there is no way to tell which is correct. Malformed records don't count towards duplicate keys.
    """
    key = schema.names[0]
    records = materialize(_deduplicate_with_counts(extract, schema))
    key_flags = records.groupBy(key).agg(
        (count_if(isnull(FAULT_COLUMN)) > 1).alias("shared")
    )
    duplicate_keys = materialize(key_flags.filter("shared"))
    flagged = join_dimension(
        records, duplicate_keys, key, "left", spread_by=schema.names
    )
    numeric_columns = [
        parse(schema[name]) for name in get_columns_of_type(schema, NumericType)
    ]
    reason = (
        when(isnotnull(FAULT_COLUMN), col(FAULT_COLUMN))
        .when(col(key) == "", "missing_key")
        .when(_any_null(numeric_columns), "bad_number")
        .when(col("shared"), "repeated_key")
    )
    return flagged.select(
        *schema.names, reason.alias("reason"), "source_rows", RAW_RECORD_COLUMN
    )


def get_accepted_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return the classified records that passed validation, cast to `schema`."""
    return cast_to_schema(records.filter(col("reason").isNull()), schema)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the classified records that failed validation, with their raw values."""
    return records.dropna(subset="reason")


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejected records and their source rows per key and reason."""
    return rejects.groupBy(col(rejects.columns[0]).alias("record_key"), "reason").agg(
        count("*").alias("records"), F.sum("source_rows").alias("source_rows")
    )


def diff_restatement(
    incoming: DataFrame, stored: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the lines that would be `added`, `changed` or `missing` if `incoming` restated a period.

    Null and empty strings compare equal. Stored lines outside the period are looked up only for the
    few incoming ids not found in the period, which keeps most of the history out of the comparison.
    """
    key, *value_columns = TRANSACTIONS.names
    day = col("transaction_date")
    in_period = stored.filter(day.between(start_date, end_date))
    outside_period = stored.filter(day.isNull() | ~day.between(start_date, end_date))
    unmatched_keys = materialize(incoming.select(key).join(in_period, key, "left_anti"))
    existing = in_period.unionByName(semi_join(outside_period, unmatched_keys, key))

    def pack_values(lines: DataFrame, alias: str) -> DataFrame:
        return lines.fillna("").select(key, struct(value_columns).alias(alias))

    joined = pack_values(incoming, "new").join(
        pack_values(existing, "old"), key, "full"
    )
    status = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "missing")
        .otherwise("changed")
    )
    changed_columns = [
        when(~equal_null(f"new.{name}", f"old.{name}"), name) for name in value_columns
    ]
    return joined.filter(~equal_null("new", "old")).select(
        key,
        status.alias("status"),
        when(status == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        (zeroifnull("new.revenue") - zeroifnull("old.revenue")).alias("revenue_change"),
    )
