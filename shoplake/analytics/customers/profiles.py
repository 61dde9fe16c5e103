"""Customer profiles that combine account, order and clickstream data into one row per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import is_view
from shoplake.functions.measures import coalesce_zero
from shoplake.functions.nulls import has
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_orders, current_products, current_users
from shoplake.schemas import AMOUNT_TOTAL


def customer_profile(
    users: DataFrame, orders: DataFrame, events: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every account with its order totals, clickstream totals and most viewed category.

    Each source is pre-aggregated to one row per user, so high-volume accounts cannot skew the joins.
    """
    order_metrics = (
        current_orders(orders, "user_id", "order_date", "total_amount")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("revenue"),
            F.max("order_date").alias("last_order_at"),
        )
    )
    event_metrics = events.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.max("timestamp").alias("last_seen_at"),
    )
    return (
        current_users(users, "region", "signup_date")
        .join(order_metrics, "user_id", "left")
        .join(event_metrics, "user_id", "left")
        .join(_most_viewed_categories(events, products), "user_id", "left")
        .select(
            "user_id",
            "region",
            "signup_date",
            coalesce_zero("order_count").alias("order_count"),
            coalesce_zero("revenue", AMOUNT_TOTAL).alias("revenue"),
            "last_order_at",
            coalesce_zero("events").alias("events"),
            coalesce_zero("sessions").alias("sessions"),
            "last_seen_at",
            "top_category_id",
        )
    )


def _most_viewed_categories(events: DataFrame, products: DataFrame) -> DataFrame:
    views = events.filter(has("user_id", "product_id") & is_view()).select(
        "user_id", "product_id"
    )
    catalog = current_products(products, "category_id").filter(has("category_id"))
    top_category = F.min(F.struct(-F.col("count"), "category_id"))["category_id"]
    view_counts = (
        skew_join(views, catalog, "product_id")
        .groupBy("user_id", "category_id")
        .count()
    )
    return view_counts.groupBy("user_id").agg(top_category.alias("top_category_id"))
