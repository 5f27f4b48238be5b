"""Read and write CSV and JSON in formats compatible with spreadsheets, BI tools and dashboards."""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    isnotnull,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillscope.sources.files import Folder
from tillscope.sources.records import read_records
from tillscope.sources.schemas import FAULT_COLUMN, RAW_RECORD_COLUMN, STRING

# UTF-8 CSV with a header and doubled quotes. Spark's defaults trim text and escape with backslashes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size, since each exported file is read back by a single task.
RECORDS_PER_FILE = 1_000_000

# Artifacts that Spark's output committers write alongside the data files.
_WRITER_ARTIFACT_GLOBS = (
    "_SUCCESS",
    "_temporary",
    "__magic*",
    ".spark-staging-*",
    ".*.crc",
)

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def _create_overwrite_writer(
    rows: DataFrame, path: str, entry_pattern: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that `path` holds at most a previous export."""
    for name in Folder(rows.sparkSession, path).names(hidden=True):
        if not any(
            fnmatchcase(name, pattern)
            for pattern in (entry_pattern, *_WRITER_ARTIFACT_GLOBS)
        ):
            raise FileExistsError(f"{path} is not an earlier export: it holds {name}")
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_csv(rows: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write a folder of CSV files, overwriting any previous export even if `rows` is empty.

    Sort order is preserved when the files are read in name order. Nulls become empty fields.
    With `split_by`, the output is partitioned by that column.
    """
    if split_by:
        writer = _create_overwrite_writer(rows, path, f"{split_by}=*").partitionBy(
            split_by
        )
    else:
        writer = _create_overwrite_writer(rows, path, "part-*.csv")
    writer.options(maxRecordsPerFile=RECORDS_PER_FILE, **CSV_OPTIONS).csv(path)


def _align_schema_to_header(
    header: list[str], path: str, schema: StructType
) -> StructType:
    if missing := [name for name in schema.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    if duplicates := [name for name in schema.names if header.count(name) > 1]:
        raise ValueError(f"{path} repeats the columns {', '.join(duplicates)}")
    return StructType(
        [schema[n] if n in schema.names else StructField(n, STRING) for n in header]
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a saved report or export, matching the columns of `schema` to the header by name.

    Empty fields become empty strings in string columns and null elsewhere. A missing column, a
    malformed record or a file with a different header is an error. Each file is read by one task.
    """
    reader = spark.read.options(
        multiLine=True, enforceSchema=False, lineSep="\n", **CSV_OPTIONS
    )
    header = reader.csv(path).columns
    # Set the line separator explicitly, or Spark would also normalize it inside quoted fields.
    if header and header[-1].endswith("\r"):
        header = reader.option("lineSep", "\r\n").csv(path).columns
    rows = reader.csv(
        path, _align_schema_to_header(header, path, schema), mode="FAILFAST"
    )
    return rows.select(schema.names).fillna("")


def _count_fields(record: Column) -> Column:
    stripped = regexp_replace(record, f"(?:^|(?<=,)){_QUOTED_FIELD_PATTERN}?", "")
    unquoted = when(record.contains('"'), stripped).otherwise(record)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def _has_malformed_quotes(record: Column) -> Column:
    field_pattern = f'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
    return record.contains('"') & ~record.rlike(
        rf"\A{field_pattern}(?:,{field_pattern})*+\z"
    )


def read_raw_csv(
    spark: SparkSession, path: str, schema: StructType, tolerant: bool = False
) -> DataFrame:
    """Read an external CSV with the columns of `schema` as strings, for downstream validation.

    Files of any size are read in parallel, even with multiline fields. Truncated lines are padded
    with nulls. Two faults raise an error, because values may have shifted into the wrong columns:
    `too_many_fields`, even if the extra ones are empty, and `bad_quotes`, a quoted field that is
    unterminated or has text after its closing quote. Neither affects any other record.

    With `tolerant`, malformed records are returned with their fault in `FAULT_COLUMN` and their raw
    text in `RAW_RECORD_COLUMN`; both are null for other records. Malformed quotes are then treated
    as literal characters.
    """
    header, records = read_records(spark, path)
    names = _align_schema_to_header(header, path, schema).names
    schema_ddl = ", ".join(f"_{index} string" for index in range(len(names)))
    options = {name: str(value) for name, value in CSV_OPTIONS.items()} | {
        "header": "false"
    }
    # Most records have no quotes, and splitting those on commas is much cheaper than CSV parsing.
    has_quotes = col("record").contains('"')
    parsed_fields = when(has_quotes, from_csv("record", schema_ddl, options))
    split_fields = when(~has_quotes, split("record", ","))

    def get_field(name: str, parsed: Column, tokens: Column) -> Column:
        index = names.index(name)
        return coalesce(
            parsed[f"_{index}"], when(get(tokens, index) != "", get(tokens, index))
        )

    def build_error(message: str) -> Column:
        return raise_error(concat(lit(f"{message} in {path}: "), "record"))

    field_count = _count_fields(col("record"))
    has_bad_quotes = _has_malformed_quotes(col("record"))
    header_values = array(
        *[get_field(name, parsed_fields, split_fields) for name in schema.names]
    )
    header_matches = header_values.eqNullSafe(lit(schema.names)) & (
        field_count == len(names)
    )
    row_filter = when(
        col("header"),
        when(header_matches, False).otherwise(build_error("another header")),
    )
    columns = [
        get_field(name, col("fields"), col("pieces")).alias(name)
        for name in schema.names
    ]
    if not tolerant:
        row_filter = row_filter.when(
            has_bad_quotes, build_error("a quote is not closed properly")
        )
        row_filter = row_filter.when(
            field_count > len(names), build_error("too many fields")
        )
        valid_records = records.filter(row_filter.otherwise(True))
        return valid_records.withColumns(
            {"fields": parsed_fields, "pieces": split_fields}
        ).select(columns)

    fault = when(has_bad_quotes, "bad_quotes").when(
        field_count > len(names), "too_many_fields"
    )
    flagged = records.filter(row_filter.otherwise(True)).withColumn(FAULT_COLUMN, fault)
    literal_fields = from_csv(
        "record", schema_ddl, options | {"quote": "", "escape": ""}
    )
    fields = when(col(FAULT_COLUMN) == "bad_quotes", literal_fields).otherwise(
        parsed_fields
    )
    raw = when(isnotnull(FAULT_COLUMN), col("record")).alias(RAW_RECORD_COLUMN)
    return flagged.withColumns({"fields": fields, "pieces": split_fields}).select(
        *columns, FAULT_COLUMN, raw
    )


def write_json(documents: DataFrame, path: str) -> None:
    """Write one JSON document per row, including null fields, overwriting any previous export."""
    _create_overwrite_writer(documents, path, "part-*.json").json(
        path, ignoreNullFields=False
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read documents written by `write_json`, failing on any that don't match `schema`."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
