"""Campaign performance and return on ad spend (ROAS) by channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.reports.conversion import action_counts
from shoplake.functions.events import conversion_rate, earliest
from shoplake.functions.measures import coalesce_zero, safe_divide, sum_columns
from shoplake.functions.nulls import has
from shoplake.functions.text import normalized_label, referrer_host
from shoplake.operators.versions import current_orders
from shoplake.schemas import AMOUNT_TOTAL, LINE_TOTAL


def campaign_performance(events: DataFrame) -> DataFrame:
    """Compute sessions and conversion rate per campaign and referrer host, normalizing case and padding."""
    normalized_events = events.withColumns(
        {
            "campaign": normalized_label(F.col("campaign")),
            "referrer_host": referrer_host(F.col("referrer")),
        }
    )
    return (
        action_counts(normalized_events, ["campaign", "referrer_host", "session_id"])
        .groupBy("campaign", "referrer_host")
        .agg(
            F.count("session_id").alias("sessions"),
            F.count_if(has("session_id") & (F.col("purchases") > 0)).alias(
                "buying_sessions"
            ),
            *sum_columns("views", "purchases"),
        )
        .select("*", conversion_rate())
    )


def channel_return_on_spend(
    channels: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute ROAS per channel: total order revenue of users acquired by first touch, divided by the cost of visits."""
    visits = events.groupBy("channel_id").agg(
        F.count_distinct("session_id").alias("visits")
    )
    first_touch_channels = (
        events.filter(has("user_id", "channel_id"))
        .groupBy("user_id")
        .agg(earliest("channel_id").alias("channel_id"))
    )
    user_revenue = (
        current_orders(orders, "user_id", "total_amount")
        .groupBy("user_id")
        .agg(F.sum("total_amount").alias("spent"))
    )
    acquisitions = (
        first_touch_channels.join(user_revenue, "user_id", "left")
        .groupBy("channel_id")
        .agg(F.count("*").alias("acquired_users"), F.sum("spent").alias("revenue"))
    )
    return (
        channels.join(visits, "channel_id", "left")
        .join(acquisitions, "channel_id", "left")
        .select(
            "channel_id",
            "channel_name",
            coalesce_zero("visits").alias("visits"),
            (coalesce_zero("visits") * F.col("cost_per_visit"))
            .cast(LINE_TOTAL)
            .alias("spend"),
            coalesce_zero("acquired_users").alias("acquired_users"),
            coalesce_zero("revenue", AMOUNT_TOTAL).alias("revenue"),
        )
        .withColumn("return_on_spend", safe_divide(F.col("revenue"), F.col("spend")))
    )
