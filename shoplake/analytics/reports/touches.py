"""First-touch and last-touch marketing channel attribution.

A touch is an event that has a channel. Events with a null timestamp sort first. Touches with the same timestamp
are ordered by the optional `tiebreak` columns and then by channel, so results are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.functions.times import coalesce_min_timestamp
from shoplake.operators.ordered import (
    RunningAggregate,
    time_slices,
    with_running_aggregates,
)
from shoplake.operators.skew import skew_join


def attributable_events(events: DataFrame) -> DataFrame:
    """Return events that have a channel, regardless of action."""
    return events.filter(has("channel_id"))


def first_touch(events: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add `first_touch`: the channel of the user's earliest touch, or null for events that precede it."""
    first_touches = (
        attributable_events(events)
        .groupBy("user_id")
        .agg(F.min(_journey_sort_key(tiebreak)).alias("_first"))
    )
    is_attributed = F.col("_first.at") <= coalesce_min_timestamp(F.col("timestamp"))
    joined = skew_join(events, first_touches, "user_id", "left")
    return joined.select(
        *events.columns,
        F.when(is_attributed, F.col("_first.channel_id")).alias("first_touch")
    )


def running_last_touch(events: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add `last_touch`: the event's channel, falling back to the user's latest touch as of the event time."""
    return _with_first_last_touch(events, tiebreak).select(
        *events.columns, F.col("_last").alias("last_touch")
    )


def event_touches(events: DataFrame) -> DataFrame:
    """Return every event with the user's first-touch and last-touch channels as of the event time."""
    events = events.select("user_id", "timestamp", "product_id", "action", "channel_id")
    attributed_events = _with_first_last_touch(events, tiebreak=())
    return attributed_events.select(
        *events.columns,
        F.col("_first").alias("first_touch"),
        F.col("_last").alias("last_touch")
    )


def distinct_touches(attributed_events: DataFrame) -> DataFrame:
    """Return the distinct combinations of user, first touch and last touch."""
    return attributed_events.select("user_id", "first_touch", "last_touch").distinct()


def attribution_states(events: DataFrame) -> DataFrame:
    """Compute `distinct_touches(event_touches(events))` from one aggregate row per user and channel, not per event."""
    user_channels = events.groupBy("user_id", "channel_id").agg(
        F.min(_journey_sort_key(())).alias("first_use")
    )
    earliest_touch = F.min(F.when(has("channel_id"), F.col("first_use"))).over(
        Window.partitionBy("user_id")
    )
    is_before_first_touch = ~has("first") | (F.col("first_use.at") < F.col("first.at"))
    states = user_channels.withColumn("first", earliest_touch).filter(
        has("channel_id") | is_before_first_touch
    )
    first_channel = F.when(has("channel_id"), F.col("first.channel_id"))
    return states.select(
        "user_id",
        first_channel.alias("first_touch"),
        F.col("channel_id").alias("last_touch"),
    )


def touch_attribution(
    events: DataFrame, tiebreak: Sequence[str] = (), final: bool = False
) -> DataFrame:
    """Pair each user's first-touch channel with every channel that was their last touch at some point.

    Equivalent to `distinct_touches` on the attributed touches, but needs only one aggregate row per user and
    channel. If `final` is true, return one row per user, with their most recent channel as `last_touch`.
    """
    touches = attributable_events(events)
    sort_key = _journey_sort_key(tiebreak)
    if final:
        return touches.groupBy("user_id").agg(
            F.min(sort_key)["channel_id"].alias("first_touch"),
            F.max(sort_key)["channel_id"].alias("last_touch"),
        )
    user_channels = touches.groupBy("user_id", "channel_id").agg(
        F.min(sort_key).alias("first_use")
    )
    first_channel = F.min("first_use").over(Window.partitionBy("user_id"))["channel_id"]
    return user_channels.select(
        "user_id",
        first_channel.alias("first_touch"),
        F.col("channel_id").alias("last_touch"),
    )


def _journey_sort_key(tiebreak: Sequence[str]) -> Column:
    return F.struct(
        coalesce_min_timestamp(F.col("timestamp")).alias("at"), *tiebreak, "channel_id"
    )


def _with_first_last_touch(events: DataFrame, tiebreak: Sequence[str]) -> DataFrame:
    """Add the `_first` and `_last` channels in one ordered pass, splitting hot user keys into time slices."""
    timestamped_events = events.withColumn(
        "_at", coalesce_min_timestamp(F.col("timestamp"))
    )
    touch = F.when(has("user_id", "channel_id"), _journey_sort_key(tiebreak))
    slices = time_slices(timestamped_events, "user_id", "_at")
    attributed_events = with_running_aggregates(
        timestamped_events,
        "user_id",
        "_at",
        slices,
        _first=RunningAggregate(F.min, touch),
        _last=RunningAggregate(F.max, touch),
    )
    last_channel = F.coalesce("channel_id", "_last.channel_id")
    return attributed_events.withColumns(
        {"_first": F.col("_first.channel_id"), "_last": last_channel}
    )
