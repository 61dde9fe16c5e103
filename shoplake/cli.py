"""The command line. A job that fails raises, so the process ends with a non-zero status for its scheduler."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from shoplake.catalog import get_all_queries
from shoplake.plans.bronze import ingest_events, ingest_incremental
from shoplake.plans.daily import run_pipeline
from shoplake.plans.erasure import erase_dormant_accounts
from shoplake.plans.gold import print_rows, publish_gold_tables, run_reports
from shoplake.plans.silver import SILVER_RULES, SilverRule, build_silver
from shoplake.schemas import TABLE_KEYS
from shoplake.session import build_session
from shoplake.sources.csv_files import file_arrival_time
from shoplake.sources.incremental import Source, parquet_source
from shoplake.sources.jdbc import Database, database_source
from shoplake.sources.lake import Lake, export_parquet, overwrite_evolving, publish_gold
from shoplake.sources.landing import read_lines
from shoplake.sources.upkeep import TARGET_FILE_BYTES, compact
from shoplake.streaming.ingest import csv_stream_scan, export_stream_scan
from shoplake.streaming.jobs import EVENT_JOBS
from shoplake.streaming.runner import bounded_stream_run

# The password is taken from the environment, since arguments show up in process lists and logs.
PASSWORD_ENV_VAR = "SHOPLAKE_DB_PASSWORD"

EVENT_READERS = {"tracker": csv_stream_scan, "export": export_stream_scan}
LAYERS = ("bronze", "silver", "gold")
MEGABYTE = 1024 * 1024


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoplake").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def daily(spark: SparkSession, options: Namespace) -> None:
    """Run the whole day: both loads, then silver, then the reports."""
    run_pipeline(
        _build_source(spark, options),
        options.events,
        Lake(spark, options.lake),
        rules=_build_silver_rules(options),
        scan_events=EVENT_READERS[options.dialect],
        stream_timeout=options.timeout,
        present=print_rows,
    )


def load_tables(spark: SparkSession, options: Namespace) -> None:
    """Append the changed rows of the database tables to bronze."""
    ingest_incremental(_build_source(spark, options), Lake(spark, options.lake))


def load_events(spark: SparkSession, options: Namespace) -> None:
    """Append the new event files to bronze."""
    ingest_events(
        EVENT_READERS[options.dialect](spark, options.events),
        Lake(spark, options.lake),
        options.timeout,
    )


def load_lines(spark: SparkSession, options: Namespace) -> None:
    """Store the landed files line by line as the bronze table that the queries on CSV layouts read."""
    overwrite_evolving(
        read_lines(spark, options.folder),
        Lake(spark, options.lake).bronze("landing_lines"),
    )


def silver(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the silver tables from bronze."""
    build_silver(Lake(spark, options.lake), _build_silver_rules(options))


def reports(spark: SparkSession, options: Namespace) -> None:
    """Produce the five daily reports from silver and print their highlights."""
    run_reports(Lake(spark, options.lake), print_rows)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Replace the gold tables of conversion and customer segments."""
    publish_gold_tables(Lake(spark, options.lake), options.as_of)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the event files."""
    events = EVENT_READERS[options.dialect](spark, options.events).select(
        "*", file_arrival_time()
    )
    writer = EVENT_JOBS[options.job](events, Lake(spark, options.lake))
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        bounded_stream_run(writer, options.timeout)


def maintain(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of tables, and print the paths that they no longer use."""
    for name in options.tables:
        table = Lake(spark, options.lake).table(options.layer, name)
        compact(table, max_folders=0, target_bytes=options.target_mb * MEGABYTE)
        for path in table.unused_folders():
            print(path)


def export(spark: SparkSession, options: Namespace) -> None:
    """Write a table's current rows as a plain Parquet folder that other tools can open."""
    export_parquet(
        Lake(spark, options.lake).table(options.layer, options.table), options.target
    )


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase dormant customers from bronze and silver, and print the replaced paths, which must then be deleted."""
    for path in erase_dormant_accounts(
        Lake(spark, options.lake), options.cutoff
    ).left_to_delete:
        print(path)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query and print its first rows."""
    rows = get_all_queries()[options.name](spark, options.data)
    if options.lake:
        rows = publish_gold(rows, Lake(spark, options.lake), options.name)
    print_rows(options.name, rows)


def list_queries(_spark: SparkSession, _options: Namespace) -> None:
    """Print the ready-made queries."""
    for name, function in sorted(get_all_queries().items()):
        print(f"{name:30} {inspect.getdoc(function)}")


def _build_source(spark: SparkSession, options: Namespace) -> Source:
    if options.exports:
        return parquet_source(spark, options.exports)
    password = os.environ.get(PASSWORD_ENV_VAR)
    database = Database(
        options.jdbc_url,
        options.jdbc_driver,
        options.user,
        password,
        options.connections,
    )
    return database_source(spark, database, dict(options.table_name))


def _build_silver_rules(options: Namespace) -> dict[str, SilverRule]:
    keys = TABLE_KEYS if options.current_only else {}
    return {
        name: replace(rule, latest_by=keys.get(name, ()))
        for name, rule in SILVER_RULES.items()
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shoplake", description="A PySpark lakehouse for a web shop."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add(daily, _lake_options, _source_options, _event_options, _silver_options)
    add(load_tables, _lake_options, _source_options)
    add(load_events, _lake_options, _event_options)
    add(load_lines, _lake_options).add_argument(
        "folder", help="folder above `input` and the other landing folders"
    )
    add(silver, _lake_options, _silver_options)
    add(reports, _lake_options)
    add(publish, _lake_options).add_argument(
        "--as-of", type=date.fromisoformat, help="day that recency counts to"
    )
    add(stream, _lake_options, _event_options, _stream_options)
    add(maintain, _lake_options, _maintain_options)
    add(export, _lake_options, _export_options)
    add(erase, _lake_options).add_argument(
        "cutoff", type=date.fromisoformat, help="first day whose activity counts"
    )
    add(query, _query_options)
    add(list_queries)
    return parser


def _lake_options(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the lake")


def _source_options(parser: ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument("--jdbc-url", help="address of the shop's database")
    origin.add_argument(
        "--exports", help="folder of Parquet exports to load instead of a database"
    )
    parser.add_argument(
        "--jdbc-driver", help="JDBC class, if the address doesn't imply it"
    )
    parser.add_argument(
        "--user", help=f"database user, whose password is in ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="connections per table",
    )
    parser.add_argument(
        "--table-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("IN_LAKE", "IN_DATABASE"),
        help="a table that the database calls otherwise; may be repeated",
    )


def _event_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--events", required=True, help="folder in which the event CSV files land"
    )
    parser.add_argument(
        "--dialect",
        choices=EVENT_READERS,
        default="tracker",
        help="one record per line, or exported files whose quoted fields may span lines",
    )
    parser.add_argument(
        "--timeout", type=float, help="seconds after which an unfinished stream fails"
    )


def _silver_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--current-only",
        action="store_true",
        help="keep only each row's current version in silver",
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=EVENT_JOBS)
    parser.add_argument(
        "--every", help="keep running, with a batch this often, such as '10 minutes'"
    )


def _maintain_options(parser: ArgumentParser) -> None:
    parser.add_argument("layer", choices=LAYERS)
    parser.add_argument("tables", nargs="+", metavar="table")
    parser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES // MEGABYTE,
        help="size of merged files",
    )


def _export_options(parser: ArgumentParser) -> None:
    parser.add_argument("layer", choices=LAYERS)
    parser.add_argument("table")
    parser.add_argument("target", help="new or empty folder")


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see list-queries"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of Parquet exports, or the bronze folder of a lake",
    )
    parser.add_argument(
        "--lake", help="lake in which to publish the whole result as a gold table"
    )
