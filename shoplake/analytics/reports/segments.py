"""Customer segmentation using fixed thresholds on purchase events or orders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import is_purchase
from shoplake.functions.measures import label_by_rules
from shoplake.functions.times import days_since
from shoplake.schemas import AMOUNT_TOTAL

# A buyer with more purchase events than this is a VIP. Events have no amount, so each is assigned a fixed value.
VIP_PURCHASES = 3
PURCHASE_VALUE = 100

# Order count and total spend thresholds that a customer must exceed for each segment.
VIP_ORDERS = 5
VIP_SPEND = 1000
LOYAL_ORDERS = 2


def purchase_events(events: DataFrame) -> DataFrame:
    """Return events whose action is exactly `purchase`."""
    return events.filter(is_purchase())


def purchase_totals(
    purchases: DataFrame, unit_value: int = PURCHASE_VALUE
) -> DataFrame:
    """Aggregate per user: `frequency` counts purchases with a session id; `monetary` is the value of all purchases."""
    return purchases.groupBy("user_id").agg(
        F.count("session_id").alias("frequency"),
        (F.count("*") * unit_value).alias("monetary"),
    )


def purchase_segments(
    events: DataFrame,
    vip_threshold: int = VIP_PURCHASES,
    unit_value: int = PURCHASE_VALUE,
) -> DataFrame:
    """Segment buyers as `VIP` or `Standard`. Requires only the clickstream, not the orders."""
    segment = label_by_rules({"VIP": F.col("frequency") > vip_threshold}, "Standard")
    return purchase_totals(purchase_events(events), unit_value).withColumn(
        "segment", segment
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Compute each user's `last_order_at`, order row count (`frequency`) and total spend (`monetary`)."""
    return orders.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_at"),
        F.count("order_id").alias("frequency"),
        F.sum("total_amount").cast(AMOUNT_TOTAL).alias("monetary"),
    )


def customer_segment(frequency: Column, monetary: Column) -> Column:
    """Classify a customer as `VIP`, `Loyal` or `Standard` by order count and total spend."""
    is_vip = (frequency > VIP_ORDERS) & (monetary > VIP_SPEND)
    return label_by_rules(
        {"VIP": is_vip, "Loyal": frequency > LOYAL_ORDERS}, "Standard"
    )


def rfm_segments(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute RFM metrics and a segment per user, with recency in days to `as_of` (or today). Guests share one row."""
    return order_totals(orders).select(
        "user_id",
        days_since(F.col("last_order_at"), as_of).alias("recency"),
        "frequency",
        "monetary",
        customer_segment(F.col("frequency"), F.col("monetary")).alias(
            "customer_segment"
        ),
    )
