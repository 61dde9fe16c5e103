"""Incremental table refreshes from new batches, avoiding a full rebuild from bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import action_indicators, is_purchase, is_view
from shoplake.functions.measures import sum_columns
from shoplake.functions.nulls import has
from shoplake.operators.versions import current_rows
from shoplake.sources.merge import (
    DEFAULT_ID_PARTITIONING,
    IdBlockPartitioning,
    merge_into,
)
from shoplake.sources.table import Batch, Table


def upsert_orders(
    changes_df: DataFrame,
    table: Table,
    partitioning: IdBlockPartitioning = DEFAULT_ID_PARTITIONING,
) -> None:
    """Upsert order versions into a table with one current row per order.

    The latest version is always kept, so late, out-of-order and replayed batches are safe.
    """
    merge_into(
        changes_df,
        table,
        partitioning.of("order_id"),
        lambda versions_df: current_rows(versions_df, "order_id"),
    )


def refresh_daily_conversion(events_df: DataFrame, table: Table, batch_id: int) -> None:
    """Merge a batch of events into the daily view and purchase counts per product.

    Late events count toward their event date, and only the affected date partitions are rewritten.
    Batches may arrive out of order, and replayed batches are skipped based on their ID.
    """
    counts_df = events_df.filter(
        has("user_id", "product_id", "timestamp") & (is_view() | is_purchase())
    ).select(
        F.to_date("timestamp").alias("event_date"),
        "product_id",
        *action_indicators(),
        F.lit(batch_id).alias("last_batch")
    )
    merge_into(
        counts_df, table, F.col("event_date"), _aggregate_daily_counts, Batch(batch_id)
    )


def _aggregate_daily_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("event_date", "product_id").agg(
        *sum_columns("views", "purchases"), F.max("last_batch").alias("last_batch")
    )
