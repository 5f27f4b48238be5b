"""Retail customer analytics on Spark. Paths can be on any file system that Spark supports."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tillscope import results
from tillscope.operators.segments import RECOMMENDATIONS, SegmentRule
from tillscope.plans import (
    adhoc,
    analysis,
    erasure,
    history,
    loading,
    merging,
    publishing,
)
from tillscope.queries.catalogue import ANALYSES
from tillscope.session import build_session
from tillscope.sources import schemas, tables
from tillscope.sources.store import ConcurrentModificationError, Store
from tillscope.sources.text_formats import CSV_OPTIONS
from tillscope.streaming import launch
from tillscope.streaming.runner import run_available_now

log = logging.getLogger("tillscope")

Options = argparse.Namespace

# Data and storage errors that are logged without a traceback.
HANDLED_ERRORS = (
    analysis.StageFailedError,
    loading.LoadValidationError,
    erasure.ErasureIncompleteError,
    ConcurrentModificationError,
    SparkRuntimeException,
    OSError,
)


def _load_rules_file(path: str) -> dict[str, Any]:
    """Load the segment `rules` and `recommendations` from a local JSON file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return {
        "rules": [SegmentRule(**entry) for entry in config["rules"]],
        "recommendations": RECOMMENDATIONS | config.get("recommendations", {}),
    }


def _show_or_export(rows: DataFrame, options: Options) -> None:
    if options.csv:
        rows.write.options(**CSV_OPTIONS).csv(options.csv)
    else:
        rows.show(options.rows, truncate=60)


def _run_analysis_job(spark: SparkSession, options: Options) -> None:
    """Run the analysis on three CSV inputs to produce eight reports and the dashboard data."""
    outputs = analysis.run(
        spark,
        options.input,
        options.output,
        options.as_of,
        start_at=options.start_at,
        stop_after=options.stop_after,
        **options.rules,
    )
    log.info("outputs are in %s", outputs.folder)


def _load_extracts(spark: SparkSession, options: Options) -> None:
    """Overwrite stored tables from CSV extracts, either all-or-nothing or quarantining bad records."""
    store = Store(spark, options.store)
    if options.quarantine:
        loading.load_csv_tolerantly(store, options.input, options.tables)
    else:
        loading.load_strictly(
            store, loading.read_extracts(spark, options.input, options.tables)
        )


def _restate_months(spark: SparkSession, options: Options) -> None:
    """Overwrite the given months of the stored fact table from a CSV extract."""
    extracts = loading.read_extracts(
        spark, options.input, ["transactions"], tolerant=True
    )
    loading.restate_months(
        Store(spark, options.store), extracts["transactions"], options.months
    )


def _apply_feeds(spark: SparkSession, options: Options) -> None:
    """Merge Parquet feeds into the stored tables and refresh the customer metrics."""
    merging.apply_feeds(
        Store(spark, options.store),
        spark.read.schema(schemas.TRANSACTION_FEED).parquet(options.transactions),
        spark.read.schema(schemas.CUSTOMER_FEED).parquet(options.customers),
        options.as_of,
    )


def _merge_history(spark: SparkSession, options: Options) -> None:
    """Merge a feed into the customer history, initializing it from the customers table if needed."""
    store = Store(spark, options.store)
    if not store.changed_in(history.CUSTOMER_HISTORY):
        history.initialize_history(store, tables.read_customers(store))
    feed_df = spark.read.schema(schemas.CUSTOMER_FEED).parquet(options.customers)
    history.merge_history(store, feed_df)


def _erase_customers(spark: SparkSession, options: Options) -> None:
    """Apply a customer feed's erasure requests. If old files still contain the ids, list them and fail."""
    feed_df = spark.read.schema(schemas.CUSTOMER_FEED).parquet(options.customers)
    try:
        erasure.erase_customers(Store(spark, options.store), feed_df)
    except erasure.ErasureIncompleteError as exc:
        print(*exc.paths, sep="\n")
        raise


def _publish(spark: SparkSession, options: Options) -> None:
    """Derive tables, e-mail lists or models from the stored tables, in the order given."""
    for job in options.jobs:
        publishing.JOBS[job](Store(spark, options.store), options.as_of)


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    writer = launch.prepare_job(
        options.job, Store(spark, options.store), options.inbox, options.as_of
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _show_table(spark: SparkSession, options: Options) -> None:
    """Show or export a job's output from the store."""
    _show_or_export(
        results.READERS[options.name](Store(spark, options.store), options.as_of),
        options,
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Query the stored transactions, customers and products."""
    retail_tables = tables.read_retail(Store(spark, options.store))
    _show_or_export(
        adhoc.run_sql(spark, retail_tables, options.statement, options.parameters),
        options,
    )


def _run_named_analysis(spark: SparkSession, options: Options) -> None:
    """Run a built-in analysis on a folder of Parquet tables."""
    _show_or_export(ANALYSES[options.name](spark, options.data), options)


def _list_superseded(spark: SparkSession, options: Options) -> None:
    """List the folders and files in the store that are no longer referenced by any table."""
    for path in Store(spark, options.store).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    store_args, input_args, as_of_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store_args.add_argument(
        "--store", required=True, help="root folder of the stored tables"
    )
    input_args.add_argument("--input", required=True, help="folder with <table>.csv")
    as_of_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day that recency counts to (default: today)",
    )
    output_args.add_argument(
        "--csv", help="write all rows to this new folder instead of showing some"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", _run_analysis_job, input_args, as_of_args)
    run_parser.add_argument(
        "--output", required=True, help="folder for the reports and stored tables"
    )
    run_parser.add_argument(
        "--start-at", choices=analysis.STAGES, default=analysis.STAGES[0]
    )
    run_parser.add_argument(
        "--stop-after", choices=analysis.STAGES, default=analysis.STAGES[-1]
    )
    run_parser.add_argument(
        "--rules", type=_load_rules_file, default={}, help="JSON file of segment rules"
    )

    load_parser = add_command("load", _load_extracts, input_args, store_args)
    load_parser.add_argument(
        "--tables",
        nargs="+",
        choices=schemas.RETAIL_SCHEMAS,
        default=list(schemas.RETAIL_SCHEMAS),
    )
    load_parser.add_argument(
        "--quarantine", action="store_true", help="set bad records aside and go on"
    )

    restate_parser = add_command("restate", _restate_months, input_args, store_args)
    restate_parser.add_argument("--months", nargs="+", required=True, metavar="YYYY-MM")

    feeds_parser = add_command("apply-feeds", _apply_feeds, store_args, as_of_args)
    feeds_parser.add_argument(
        "--transactions", required=True, help="path of the transaction feed"
    )
    feeds_parser.add_argument(
        "--customers", required=True, help="path of the customer feed"
    )

    for command_parser in (
        add_command("history", _merge_history, store_args),
        add_command("erase", _erase_customers, store_args),
    ):
        command_parser.add_argument(
            "--customers", required=True, help="path of the customer feed"
        )

    publish_parser = add_command("publish", _publish, store_args, as_of_args)
    publish_parser.add_argument("jobs", nargs="+", choices=publishing.JOBS)

    stream_parser = add_command("stream", _run_stream, store_args, as_of_args)
    stream_parser.add_argument("job", choices=launch.JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    show_parser = add_command("show", _show_table, store_args, as_of_args, output_args)
    show_parser.add_argument("name", choices=results.READERS)

    sql_parser = add_command("sql", _sql, store_args, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "parameters", nargs="*", help="a value for each ? in the statement"
    )

    analyse_parser = add_command("analyse", _run_named_analysis, output_args)
    analyse_parser.add_argument(
        "name", choices=ANALYSES, metavar="NAME", help="see the list command"
    )
    analyse_parser.add_argument(
        "--data", required=True, help="folder with <table>.parquet"
    )

    add_command("superseded", _list_superseded, store_args)
    subparsers.add_parser("list", help="List the ready-made analyses.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 after logging the error."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, analysis_fn in ANALYSES.items():
            print(f"{name:<28}{analysis_fn.__doc__}")
        return 0
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.handler(SparkSession.getActiveSession() or build_session(), options)
    except HANDLED_ERRORS as exc:
        log.error("%s", exc)
        return 1
    return 0
