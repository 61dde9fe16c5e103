"""Deduplicate incoming events and route them by arrival delay."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplake.functions.measures import label_by_rules
from shoplake.functions.nulls import has
from shoplake.functions.times import seconds_between
from shoplake.operators.cleaning import clean_clickstream
from shoplake.schemas import ARRIVED_AT, EVENT_FIELDS
from shoplake.sources.merge import append_unseen
from shoplake.sources.table import Table
from shoplake.streaming.ingest import stream_append_evolving
from shoplake.streaming.runner import for_each_batch

# An event that takes longer than this to arrive is late.
MAX_DELAY = timedelta(hours=1)


def deduplicate_events(events: DataFrame, table: Table) -> DataStreamWriter:
    """Append events from known users to `table`, dropping duplicates no matter how late they arrive.

    Duplicates share a timestamp, so each batch is compared only with the partitions for its event dates.
    """
    date_partition = F.coalesce(F.to_date("timestamp").cast("string"), F.lit("undated"))
    cleaned = clean_clickstream(events).select(*EVENT_FIELDS)
    return for_each_batch(
        cleaned,
        table,
        lambda batch_df, _: append_unseen(batch_df, table, date_partition),
    )


def route_by_delay(
    events: DataFrame, table: Table, max_delay: timedelta = MAX_DELAY
) -> DataStreamWriter:
    """Append each event to `table` exactly once, partitioned by `route`: `on_time`, `late`, `future` or `undated`."""
    routes = {
        "undated": ~has("timestamp"),
        "future": _delay() < 0,
        "late": _delay() > max_delay.total_seconds(),
    }
    routed_events = events.withColumn("route", label_by_rules(routes, "on_time"))
    return stream_append_evolving(routed_events, table).partitionBy("route")


def delay_report(routed_events: DataFrame) -> DataFrame:
    """Return the event count, maximum delay and number of distinct event dates per arrival date and route."""
    return routed_events.groupBy(
        F.to_date(ARRIVED_AT).alias("arrival_date"), "route"
    ).agg(
        F.count("*").alias("events"),
        F.floor(F.max(_delay())).cast("bigint").alias("max_delay_seconds"),
        F.count_distinct(F.to_date("timestamp")).alias("event_dates"),
    )


def _delay() -> Column:
    return seconds_between(F.col("timestamp"), F.col(ARRIVED_AT))
