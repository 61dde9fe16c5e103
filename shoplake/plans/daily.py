"""The end-to-end daily pipeline, run as a single Spark application."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.bronze import TableLoadResult, ingest_events, ingest_incremental
from shoplake.plans.gold import Presenter, log_rows, run_reports
from shoplake.plans.silver import (
    SILVER_RULES,
    SilverRule,
    TableRebuildResult,
    build_silver,
)
from shoplake.schemas import DATABASE_TABLES
from shoplake.session import run_jobs_concurrently
from shoplake.sources.incremental import Source
from shoplake.sources.lake import Lake
from shoplake.streaming.ingest import csv_stream_scan


class DailyRunResult(NamedTuple):
    loads: list[TableLoadResult]
    rebuilds: list[TableRebuildResult]
    reports: dict[str, DataFrame]


def run_pipeline(
    source: Source,
    events_dir: str,
    lake: Lake,
    *,
    tables: Sequence[str] = DATABASE_TABLES,
    rules: Mapping[str, SilverRule] = SILVER_RULES,
    scan_events: Callable[[SparkSession, str], DataFrame] = csv_stream_scan,
    stream_timeout: float | None = None,
    present: Presenter = log_rows,
) -> DailyRunResult:
    """Ingest database tables and event files concurrently, then rebuild silver, then publish the reports.

    A failing step raises and skips the downstream steps. Every step resumes from stored state, so rerun the
    pipeline to recover: loads are idempotent, and readers see the previous silver version in the meantime.
    """
    loads, _ = run_jobs_concurrently(
        lake.spark,
        lambda: ingest_incremental(source, lake, tables),
        lambda: ingest_events(
            scan_events(lake.spark, events_dir), lake, stream_timeout
        ),
    )
    rebuilds = build_silver(lake, rules)
    return DailyRunResult(loads, rebuilds, run_reports(lake, present))
