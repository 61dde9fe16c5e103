"""Session metrics keyed by the tracker's session ID. Only aggregations are used, so sessions can be any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import earliest, is_cart, is_purchase, is_view
from shoplake.functions.measures import percentage, sum_if
from shoplake.functions.nulls import has
from shoplake.operators.skew import skew_join


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events that have a session ID and a timestamp, including anonymous events."""
    return events.filter(has("session_id", "timestamp"))


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session, attributing the session and its pre-login events to the first user seen in it."""
    by_session = filter_session_events(events).groupBy("session_id")
    summaries = by_session.agg(
        earliest("user_id").alias("user_id"),
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count("*").alias("events"),
        F.count_if(~has("user_id")).alias("anonymous_events"),
        F.count_if(is_purchase()).alias("purchases"),
        sum_if(F.col("stay_duration") > 0, F.col("stay_duration")).alias(
            "stay_seconds"
        ),
        earliest("url").alias("landing_url"),
    )
    # Computed separately: a distinct count in the same aggregation would shuffle all other measures once per product.
    product_counts = by_session.agg(F.count_distinct("product_id").alias("products"))
    *leading_cols, dwell_time_col, landing_url_col = summaries.columns
    return summaries.join(product_counts, "session_id").select(
        *leading_cols, "products", dwell_time_col, landing_url_col
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions per entry channel that view, add to cart and purchase, in that order."""
    session_events = filter_session_events(events)
    first_views = (
        session_events.filter(is_view())
        .groupBy("session_id")
        .agg(F.min("timestamp").alias("viewed_at"))
    )
    first_carts = (
        skew_join(
            session_events.filter(is_cart()).select("session_id", "timestamp"),
            first_views,
            "session_id",
        )
        .filter(F.col("timestamp") >= F.col("viewed_at"))
        .groupBy("session_id")
        .agg(F.min("timestamp").alias("carted_at"))
    )
    summaries = session_events.groupBy("session_id").agg(
        earliest("channel_id").alias("channel_id"),
        F.bool_or(is_view()).alias("has_viewed"),
        F.max(F.when(is_purchase(), F.col("timestamp"))).alias("last_purchase_at"),
    )
    return (
        summaries.join(first_carts, "session_id", "left")
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("has_viewed").alias("viewed"),
            F.count("carted_at").alias("carted"),
            F.count_if(F.col("last_purchase_at") >= F.col("carted_at")).alias(
                "purchased"
            ),
        )
        .withColumn("completion_pct", percentage(F.col("purchased"), F.col("viewed")))
    )
