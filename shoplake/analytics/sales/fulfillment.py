"""Order outcomes and fulfillment times, derived from the order version history in the bronze layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.functions.text import normalized_label
from shoplake.functions.times import SECONDS_PER_HOUR, month_start, seconds_between
from shoplake.operators.versions import current_orders
from shoplake.schemas import UPDATED_AT

FINAL_STATUSES = ("delivered", "returned", "cancelled")
TIMED_STATUSES = ("shipped", "delivered")


def order_fulfillment(orders: DataFrame) -> DataFrame:
    """Compute the order count, current count per final status and mean hours to each milestone, by order month.

    A milestone's timestamp comes from the earliest order version whose normalized status matches it.
    """
    orders = orders.withColumn("status", normalized_label(F.col("order_status")))
    status = F.col("status")
    milestones = orders.groupBy("order_id").agg(
        *(
            F.min(F.when(status == name, F.col(UPDATED_AT))).alias(f"{name}_at")
            for name in TIMED_STATUSES
        )
    )
    return (
        current_orders(orders, "order_date", "status")
        .filter(has("order_date"))
        .join(milestones, "order_id")
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            *(F.count_if(status == name).alias(name) for name in FINAL_STATUSES),
            *(
                F.avg(_hours_until(f"{name}_at")).alias(f"hours_until_{name}")
                for name in TIMED_STATUSES
            ),
        )
    )


def _hours_until(milestone_column: str) -> Column:
    return (
        seconds_between(F.col("order_date"), F.col(milestone_column)).cast("double")
        / SECONDS_PER_HOUR
    )
