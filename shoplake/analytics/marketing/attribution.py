"""Rule-based attribution of purchases and orders to preceding touchpoints."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.events import earliest, is_purchase, latest
from shoplake.functions.measures import coalesce_zero, sum_columns
from shoplake.functions.nulls import has
from shoplake.functions.times import SECONDS_PER_HOUR, seconds_between
from shoplake.operators.ordered import (
    RunningAggregate,
    time_slices,
    with_running_aggregates,
)
from shoplake.operators.skew import skew_join
from shoplake.operators.unions import union_all
from shoplake.operators.versions import current_orders

# The attribution lookback window and the half-life of time-decay credit.
LOOKBACK = timedelta(days=30)
HALF_LIFE = timedelta(days=7)


def get_valid_touchpoints(events: DataFrame) -> DataFrame:
    """Select `user_id`, `timestamp` and `channel_id` from events where all three are non-null."""
    columns = ("user_id", "timestamp", "channel_id")
    return events.filter(has(*columns)).select(*columns)


def get_valid_purchases(events: DataFrame) -> DataFrame:
    """Select `user_id` and `timestamp` from purchase events where both are non-null."""
    return events.filter(has("user_id", "timestamp") & is_purchase()).select(
        "user_id", "timestamp"
    )


def get_first_purchases(events: DataFrame) -> DataFrame:
    """Return each buyer's earliest purchase timestamp as `converted_at`."""
    return (
        get_valid_purchases(events)
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("converted_at"))
    )


def first_last_touch_matrix(events: DataFrame) -> DataFrame:
    """Count buyers by the first-touch and last-touch channels of their first purchase.

    `avg_hours` is the mean time from first touch to purchase. Buyers with no prior touchpoint are grouped under nulls.
    """
    journeys = events.filter(
        has("user_id", "timestamp") & (has("channel_id") | is_purchase())
    )
    first_touched_at = F.min(F.when(has("channel_id"), F.col("timestamp")))
    buyers = (
        skew_join(
            journeys.select("user_id", "timestamp", "channel_id"),
            get_first_purchases(events),
            "user_id",
        )
        .filter(F.col("timestamp") <= F.col("converted_at"))
        .groupBy("user_id")
        .agg(
            earliest("channel_id").alias("first_touch"),
            latest("channel_id").alias("last_touch"),
            seconds_between(first_touched_at, F.max("converted_at")).alias("seconds"),
        )
    )
    return buyers.groupBy("first_touch", "last_touch").agg(
        F.count("*").alias("buyers"),
        (F.avg(F.col("seconds").cast("double")) / SECONDS_PER_HOUR).alias("avg_hours"),
    )


def order_touch_attribution(
    orders: DataFrame, events: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the distinct touchpoint count and the first and last channel in each current order's `lookback` window.

    To avoid a range join, both window boundaries are unioned into the customer's touchpoint timeline. Each
    boundary row then gets the running touchpoint count and the nearest touchpoint inside the window.
    """
    latest_orders = current_orders(orders, "user_id", "order_date", "total_amount")
    touches = get_valid_touchpoints(events)
    boundaries = latest_orders.filter(has("user_id", "order_date")).select(
        "order_id",
        "user_id",
        "total_amount",
        F.inline(
            F.array(
                _window_boundary(F.col("order_date") - lookback, True),
                _window_boundary(F.col("order_date"), False),
            )
        ),
    )
    # On timestamp ties, sort the window start before touchpoints and the end after them, so both bounds are inclusive.
    tiebreaker = F.when(F.col("opens"), 0).when(~F.col("opens"), 2).otherwise(1)
    touch = F.when(has("channel_id"), F.struct("timestamp", "channel_id"))
    timeline = with_running_aggregates(
        union_all([boundaries, touches]).withColumn("turn", tiebreaker),
        "user_id",
        ["timestamp", "turn"],
        time_slices(
            union_all([touches, orders.withColumnRenamed("order_date", "timestamp")]),
            "user_id",
        ),
        distinct=True,
        seen=RunningAggregate(F.sum, has("channel_id").cast("bigint")),
        before=RunningAggregate(F.max, touch),
        after=RunningAggregate(F.min, touch, backward=True),
    )
    attributed = (
        union_all(
            [
                timeline.filter(has("order_id")),
                latest_orders.filter(~has("user_id", "order_date")),
            ]
        )
        .groupBy("order_id", "user_id", "total_amount")
        .agg(
            coalesce_zero(
                F.sum(F.when(F.col("opens"), -F.col("seen")).otherwise(F.col("seen")))
            ).alias("touches"),
            F.max(F.when(F.col("opens"), F.col("after.channel_id"))).alias(
                "first_touch"
            ),
            F.max(F.when(~F.col("opens"), F.col("before.channel_id"))).alias(
                "last_touch"
            ),
        )
    )
    has_touches = F.col("touches") > 0
    return attributed.withColumns(
        {
            name: F.when(has_touches, F.col(name))
            for name in ("first_touch", "last_touch")
        }
    )


def multi_touch_credit(
    events: DataFrame, lookback: timedelta = LOOKBACK, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Compute linear and time-decay conversion credit per channel.

    Each touchpoint is assigned to the user's next purchase, if it occurs within `lookback`. Events are deduplicated.
    """
    # Rows with a null channel are conversions. A purchase with a channel also counts as a touchpoint.
    journeys = union_all([get_valid_touchpoints(events), get_valid_purchases(events)])
    with_next_conversion = with_running_aggregates(
        journeys,
        "user_id",
        "timestamp",
        time_slices(journeys, "user_id"),
        distinct=True,
        converted_at=RunningAggregate(
            F.min, F.when(~has("channel_id"), F.col("timestamp")), backward=True
        ),
    )
    age_seconds = seconds_between(F.col("timestamp"), F.col("converted_at")).cast(
        "double"
    )
    channel_weights = (
        with_next_conversion.filter(
            has("channel_id") & (F.col("converted_at") <= F.col("timestamp") + lookback)
        )
        .groupBy("user_id", "converted_at", "channel_id")
        .agg(
            F.count("*").alias("touches"),
            F.sum(F.pow(0.5, age_seconds / half_life.total_seconds())).alias("weight"),
        )
    )
    conversion_window = Window.partitionBy("user_id", "converted_at")
    credit_shares = channel_weights.withColumns(
        {
            "linear_credit": F.col("touches")
            / F.sum("touches").over(conversion_window),
            "decay_credit": F.try_divide(
                "weight", F.sum("weight").over(conversion_window)
            ),
        }
    )
    return credit_shares.groupBy("channel_id").agg(
        *sum_columns("touches", "linear_credit", "decay_credit")
    )


def _window_boundary(timestamp: Column, is_start: bool) -> Column:
    return F.struct(
        timestamp.cast("timestamp_ntz").alias("timestamp"),
        F.lit(is_start).alias("opens"),
    )
