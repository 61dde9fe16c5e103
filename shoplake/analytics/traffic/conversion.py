"""Conversion metrics beyond the daily report: point-in-time, by audience segment, and category hierarchy rollups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.reports.conversion import category_counts
from shoplake.analytics.sales.prices import get_product_versions
from shoplake.functions.events import (
    action_indicators,
    conversion_rate,
    is_cart,
    is_purchase,
    is_view,
)
from shoplake.functions.measures import coalesce_zero, sum_columns
from shoplake.functions.nulls import has
from shoplake.operators.graph import ancestors
from shoplake.operators.ordered import COPIES, as_of_join, time_slices
from shoplake.operators.unions import union_all
from shoplake.operators.versions import current_products
from shoplake.schemas import AMOUNT_TOTAL, UPDATED_AT


def conversion_at_event_time(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute conversion and purchase value per category, using the product version in effect at event time.

    Each event is counted once. Events that precede their product's first timestamped version are dropped.
    """
    valid_events = events.filter(has("user_id", "product_id", "timestamp")).select(
        "product_id", "timestamp", *action_indicators()
    )
    versions = get_product_versions(
        products, "category_id", "base_price"
    ).withColumnRenamed(UPDATED_AT, "timestamp")
    slices = time_slices(
        union_all([valid_events, products.withColumnRenamed(UPDATED_AT, "timestamp")]),
        "product_id",
    )
    views = F.col("views") * F.col(COPIES)
    purchases = F.col("purchases") * F.col(COPIES)
    return (
        as_of_join(valid_events, versions, "product_id", "timestamp", slices)
        .filter(has("as_of"))
        .groupBy(F.col("as_of.category_id").alias("category_id"))
        .agg(
            coalesce_zero(F.sum(views)).alias("views"),
            coalesce_zero(F.sum(purchases)).alias("purchases"),
            coalesce_zero(
                F.sum(purchases * F.col("as_of.base_price")), AMOUNT_TOTAL
            ).alias("purchase_value"),
        )
        .select("*", conversion_rate())
    )


def conversion_cube(
    events: DataFrame, dimensions: Sequence[str] = ("device", "region", "channel_id")
) -> DataFrame:
    """Compute exact distinct users, action counts and conversion over a cube of `dimensions`, with all subtotals.

    `rolled_up` is the grouping ID: a bit is set for each rolled-up dimension, with the first as the most significant.
    Events are pre-aggregated to one row per user and dimension combination before the cube expands them.
    """
    per_user = (
        events.filter(has("user_id"))
        .groupBy(*dimensions, "user_id")
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_cart()).alias("carts"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )
    cube = per_user.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count_distinct("user_id").alias("users"),
        *sum_columns("views", "carts", "purchases"),
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "users",
        "views",
        "carts",
        "purchases",
        conversion_rate(),
    )


def category_tree_conversion(
    categories: DataFrame, products: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute views, purchases and conversion for each category, including all its descendants."""
    direct_counts = category_counts(
        events.filter(has("user_id")), current_products(products, "category_id")
    )
    subtree_totals = (
        ancestors(categories, "category_id", "parent_id")
        .join(direct_counts, "category_id", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            F.count("*").alias("subtree_size"),
            coalesce_zero(F.sum("views")).alias("views"),
            coalesce_zero(F.sum("purchases")).alias("purchases"),
        )
    )
    totals_with_names = categories.select("category_id", "category_name").join(
        subtree_totals, "category_id"
    )
    return totals_with_names.select("*", conversion_rate())
