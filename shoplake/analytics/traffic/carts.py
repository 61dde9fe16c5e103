"""Cart abandonment metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import is_cart, is_purchase
from shoplake.functions.measures import percentage, sum_columns
from shoplake.functions.nulls import has
from shoplake.functions.times import period_number
from shoplake.operators.skew import skew_join


def cart_abandonment(
    events: DataFrame, conversion_window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count add-to-cart events per product with no purchase by the same user within `conversion_window`.

    Events are bucketed into periods of length `conversion_window`. A cart is converted if and only if the last
    purchase in its period, or the first in the next, falls within its window. Each cart therefore joins to one
    aggregated row instead of every purchase.
    """
    columns = ("user_id", "product_id", "timestamp")
    event_time = F.col("timestamp")
    period = period_number(F.col("timestamp"), conversion_window)
    valid_events = events.filter(has(*columns))
    cart_adds = valid_events.filter(is_cart()).select(*columns, period.alias("period"))
    purchase_bounds = (
        valid_events.filter(is_purchase())
        .select(
            *columns, F.posexplode(F.array(period, period - 1)).alias("ahead", "period")
        )
        .groupBy("user_id", "product_id", "period")
        .agg(
            F.max(F.when(F.col("ahead") == 0, event_time)).alias("last_in_period"),
            F.min(F.when(F.col("ahead") == 1, event_time)).alias("first_in_next"),
        )
    )
    is_converted = (F.col("last_in_period") >= event_time) | (
        F.col("first_in_next") <= event_time + conversion_window
    )
    return (
        skew_join(
            cart_adds.distinct(),
            purchase_bounds,
            ["user_id", "product_id", "period"],
            "left",
            profile=cart_adds,
        )
        .groupBy("product_id", "user_id")
        .agg(
            F.count("*").alias("carts"),
            (F.count("*") - F.count_if(is_converted)).alias("abandoned"),
        )
        .groupBy("product_id")
        .agg(
            *sum_columns("carts", "abandoned"),
            F.count_if(F.col("abandoned") > 0).alias("abandoning_users")
        )
        .withColumn("abandoned_pct", percentage(F.col("abandoned"), F.col("carts")))
    )
