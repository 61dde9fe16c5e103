"""Sessionize user events by inactivity gap, ignoring the tracker's session ids."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplake.functions.events import is_purchase
from shoplake.functions.measures import coalesce_zero, sum_columns
from shoplake.functions.nulls import has
from shoplake.functions.times import Grain, period_number
from shoplake.sources.table import Table
from shoplake.streaming.runner import merge_stream

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)


def track_sessions(
    events: DataFrame,
    table: Table,
    max_gap: timedelta = SESSION_GAP,
    grain: Grain = F.to_date,
) -> DataStreamWriter:
    """Maintain each user's sessions per partition in `table`. Read it with `user_sessions`.

    Each event is a zero-length session that merges with stored sessions within `max_gap`, so a late event can
    bridge two sessions.
    """
    event_sessions = events.filter(has("user_id", "timestamp")).select(
        "user_id",
        F.col("timestamp").alias("started_at"),
        F.col("timestamp").alias("ended_at"),
        F.lit(1).cast("bigint").alias("events"),
        coalesce_zero(is_purchase().cast("bigint")).alias("purchases"),
    )
    partition = grain("started_at")

    def merge_within_partitions(sessions: DataFrame) -> DataFrame:
        # Partial sessions that start in the same `max_gap` time bucket always belong together. Pre-aggregating them
        # limits the window input to a few dozen rows per user and day, even for very active users.
        bucket = period_number(F.col("started_at"), max_gap)
        buckets = _aggregate_sessions(
            sessions.withColumns({"partition": partition, "slot": bucket}),
            ["user_id", "partition", "slot"],
        )
        return _merge_sessions(buckets, ["user_id", "partition"], max_gap).drop(
            "partition"
        )

    return merge_stream(event_sessions, table, partition, merge_within_partitions)


def user_sessions(sessions: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return all sessions, including open ones, merging those that span partition boundaries."""
    return _merge_sessions(sessions, ["user_id"], max_gap)


def _merge_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = sessions.withColumn(
        "is_new", F.col("started_at") > previous_end + max_gap
    ).withColumn("session", F.count_if("is_new").over(window))
    return _aggregate_sessions(numbered, [*keys, "session"]).drop("session")


def _aggregate_sessions(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sessions.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *sum_columns("events", "purchases")
    )
