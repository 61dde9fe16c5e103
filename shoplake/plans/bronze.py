"""Ingestion of database tables and event files into the append-only bronze layer."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.schemas import ARRIVED_AT, DATABASE_TABLES, EVENTS_TABLE, TABLE_KEYS
from shoplake.session import run_concurrently
from shoplake.sources.incremental import (
    INITIAL_MARK,
    Source,
    high_water_mark,
    incremental_scan,
)
from shoplake.sources.lake import Lake, append_evolving, optional_table_scan
from shoplake.sources.scratch import checkpoint
from shoplake.sources.upkeep import compact
from shoplake.streaming.ingest import stream_append_evolving
from shoplake.streaming.runner import bounded_stream_run

log = logging.getLogger(__name__)

# Small daily increments are compacted about once a month.
FOLDERS_BEFORE_COMPACTION = 31


class TableLoadResult(NamedTuple):
    """Result of a table load: the starting high-water `mark`, rows appended, and final bronze row count."""

    table_name: str
    mark: datetime
    rows_loaded: int
    bronze_rows: int


def ingest_incremental(
    source: Source, lake: Lake, tables: Sequence[str] = DATABASE_TABLES
) -> list[TableLoadResult]:
    """Append the source rows newer than each bronze table's high-water mark. Tables load concurrently."""
    return run_concurrently(
        lake.spark, lambda table_name: load_increment(source, lake, table_name), tables
    )


def load_increment(source: Source, lake: Lake, table_name: str) -> TableLoadResult:
    """Incrementally load one table into bronze.

    The high-water mark is derived from the stored rows, so it can't get ahead of them after a crash.
    The load fails if the bronze table exists but is unreadable, since a full reload would duplicate every row.
    """
    table = lake.bronze(table_name)
    watermark, existing_count = _read_high_water_mark(optional_table_scan(table))
    loaded_count = append_evolving(source(table_name, watermark), table)
    compact(table, FOLDERS_BEFORE_COMPACTION)
    log.info("bronze %s: %d rows after %s", table_name, loaded_count, watermark)
    return TableLoadResult(
        table_name, watermark, loaded_count, existing_count + loaded_count
    )


def load_with_lookback(
    source: Source,
    lake: Lake,
    table_name: str,
    run_no: int,
    lookback: timedelta = timedelta(days=7),
    version_column: str = ARRIVED_AT,
) -> TableLoadResult:
    """Load one table starting `lookback` before its high-water mark to capture late-arriving rows.

    Rows are deduplicated on the table's key and `version_column`, and tagged with the `run_no` that first
    loaded them. Only existing rows within the lookback window are read for the comparison.
    """
    table = lake.bronze(table_name)
    existing_df = optional_table_scan(table)
    current_watermark, existing_count = _read_high_water_mark(existing_df)
    watermark = current_watermark - lookback if existing_count else INITIAL_MARK
    dedup_keys = [*TABLE_KEYS[table_name], version_column]
    source_df = source(table_name, watermark)
    new_df = source_df.dropDuplicates(dedup_keys)
    if existing_df is not None:
        overlap_df = incremental_scan(existing_df, watermark)
        new_df = new_df.join(
            overlap_df,
            [new_df[key].eqNullSafe(overlap_df[key]) for key in dedup_keys],
            "left_anti",
        )
    # Checkpoint first so that checking for an empty increment doesn't query the source a second time.
    increment_df = checkpoint(
        new_df.select(*source_df.columns, F.lit(run_no).alias("run_no"))
    )
    loaded_count = append_evolving(increment_df, table)
    log.info("bronze %s: %d unseen rows after %s", table_name, loaded_count, watermark)
    return TableLoadResult(
        table_name, watermark, loaded_count, existing_count + loaded_count
    )


def ingest_events(events: DataFrame, lake: Lake, timeout: float | None = None) -> None:
    """Append all unprocessed files from the `events` stream to bronze, then stop the stream."""
    bounded_stream_run(
        stream_append_evolving(events, lake.bronze(EVENTS_TABLE)), timeout
    )


def _read_high_water_mark(existing_df: DataFrame | None) -> tuple[datetime, int]:
    return (
        (INITIAL_MARK, 0)
        if existing_df is None
        else tuple(high_water_mark(existing_df).first())
    )
