"""Client traffic audits: bot-like event bursts and browser error rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.measures import coalesce_zero, percentage, sum_if
from shoplake.functions.nulls import has
from shoplake.functions.text import error_code
from shoplake.functions.times import SECONDS_PER_HOUR, hour_number

# An account that reaches this many events within the window is treated as automated traffic.
BURST_MIN_EVENTS = 30
BURST_WINDOW_SECONDS = 60


def burst_traffic_users(
    events: DataFrame,
    window_seconds: int = BURST_WINDOW_SECONDS,
    min_events: int = BURST_MIN_EVENTS,
) -> DataFrame:
    """Return each user's peak event count over a sliding window of `window_seconds`, and when it was first reached.

    Events are partitioned by user and hour. The last `window_seconds` of each hour are replicated into the next.
    """
    if not 0 < window_seconds <= SECONDS_PER_HOUR:
        raise ValueError("A burst must last between a second and an hour")
    interval = f"INTERVAL {window_seconds:d} SECONDS"
    hours = F.array_distinct(
        F.array(
            hour_number("timestamp"), hour_number(F.col("timestamp") + F.expr(interval))
        )
    )
    event_counts = (
        events.filter(has("user_id", "timestamp"))
        .groupBy("user_id", "timestamp")
        .agg(F.count("*").alias("events"))
        .select("*", F.posexplode(hours).alias("copy", "hour"))
    )
    # Subtracting two cumulative sums takes one pass, whereas a sliding frame is re-aggregated for every row.
    rolling_count = _count_events_up_to("CURRENT ROW") - _count_events_up_to(
        f"{interval} PRECEDING"
    )
    peak = F.min(F.struct((-F.col("load")).alias("rank"), "timestamp"))
    return (
        event_counts.withColumn("load", rolling_count)
        .filter(F.col("copy") == 0)
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            F.max("load").alias("peak_events"),
            peak["timestamp"].alias("peak_at"),
        )
        .withColumn("is_burst", F.col("peak_events") >= min_events)
    )


def client_error_rates(events: DataFrame) -> DataFrame:
    """Compute the error rate, affected sessions and most frequent error code per reported OS and browser."""
    group_cols = ["os", "browser"]
    parsed = events.select(
        *group_cols,
        error_code(F.col("error")).alias("code"),
        F.when(has("error"), F.col("session_id")).alias("failed_session"),
    )
    # Count by code and by session in one pass. Non-error events collapse to one row per client in each grouping set.
    counts = parsed.groupingSets(
        [[*group_cols, "code"], [*group_cols, "failed_session"]], *parsed.columns
    ).agg(F.count("*").alias("count"), (F.grouping("code") == 0).alias("by_code"))
    top_code = F.min(F.when(has("code"), F.struct(-F.col("count"), "code")))["code"]
    event_count = sum_if(F.col("by_code"), F.col("count"))
    error_count = sum_if(has("code"), F.col("count"))
    return counts.groupBy(*group_cols).agg(
        event_count.alias("events"),
        error_count.alias("errors"),
        percentage(error_count, event_count).alias("error_pct"),
        F.count("failed_session").alias("affected_sessions"),
        top_code.alias("top_code"),
    )


def _count_events_up_to(upper_bound: str) -> Column:
    """Return the cumulative event count per user and hour up to the frame's `upper_bound`.

    Uses a SQL expression because the DataFrame API does not support interval frame bounds.
    """
    window = f"PARTITION BY user_id, hour ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound}"
    return coalesce_zero(F.expr(f"sum(events) OVER ({window})"))
