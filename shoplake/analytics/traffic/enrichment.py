"""Event enrichment: builds the denormalized event table that analysts query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_products


def events_with_products(
    events: DataFrame, products: DataFrame, categories: DataFrame, channels: DataFrame
) -> DataFrame:
    """Enrich events that have a user ID with current product attributes and category and channel names.

    Returns one row per event. Events with a null or unmatched join key are kept, with null attributes.
    """
    user_events = events.filter(has("user_id")).select(
        "timestamp", "user_id", "product_id", "action", "channel_id"
    )
    product_dim = current_products(
        products, "product_name", "category_id", "base_price", "cost_price"
    )
    enriched = skew_join(user_events, product_dim, "product_id", "left")
    enriched = skew_join(
        enriched,
        categories.select("category_id", "category_name"),
        "category_id",
        "left",
    )
    enriched = skew_join(
        enriched,
        channels.select("channel_id", "channel_name"),
        "channel_id",
        "left",
        profile=user_events,
    )
    return enriched.select(
        *user_events.columns,
        "product_name",
        "category_id",
        "category_name",
        "channel_name",
        F.col("base_price").alias("price"),
        (F.col("base_price") - F.col("cost_price")).alias("profit"),
    )
