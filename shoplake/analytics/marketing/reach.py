"""Approximate distinct users per channel, using mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.marketing.attribution import get_valid_touchpoints
from shoplake.functions.times import month_start

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB, and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Count `events` and build a HyperLogLog sketch of `users` per day and channel."""
    return (
        get_valid_touchpoints(events)
        .groupBy(F.to_date("timestamp").alias("event_date"), "channel_id")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
        )
    )


def monthly_reach(sketches: DataFrame) -> DataFrame:
    """Sum events and estimate distinct users per month and channel. A null in either dimension marks a total row."""
    return (
        sketches.withColumn("event_month", month_start("event_date"))
        .cube("event_month", "channel_id")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )
