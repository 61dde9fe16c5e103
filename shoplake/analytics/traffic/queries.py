"""Traffic queries that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics.traffic import (
    browsing,
    carts,
    conversion,
    enrichment,
    sessions,
    sketches,
)
from shoplake.sources.raw import read_table, read_tables


def events_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events that have a user ID with product, category and channel names, price and profit."""
    tables = read_tables(
        spark, data_dir, "clickstream", "products", "categories", "marketing_channels"
    )
    return enrichment.events_with_products(*tables)


def conversion_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and purchase value per category, using the product version in effect at event time."""
    return conversion.conversion_at_event_time(
        *read_tables(spark, data_dir, "clickstream", "products")
    )


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion for every combination of device, region and channel, with subtotals."""
    return conversion.conversion_cube(read_table(spark, data_dir, "clickstream"))


def category_tree_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views and purchases through the category hierarchy."""
    tables = read_tables(spark, data_dir, "categories", "products", "clickstream")
    return conversion.category_tree_conversion(*tables)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events to one row per session."""
    return sessions.session_summary(read_table(spark, data_dir, "clickstream"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions at each funnel stage (view, cart, purchase) by entry channel."""
    return sessions.session_funnel(read_table(spark, data_dir, "clickstream"))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each product is added to a cart and not purchased within 24 hours."""
    return carts.cart_abandonment(read_table(spark, data_dir, "clickstream"))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the graph of consecutive views."""
    return browsing.product_browse_rank(read_table(spark, data_dir, "clickstream"))


def similar_products_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of similar products by the Jaccard similarity of their viewer sets."""
    return browsing.similar_products_by_audience(
        read_table(spark, data_dir, "clickstream")
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time on product pages, per category."""
    return sketches.approx_stay_quantiles(
        *read_tables(spark, data_dir, "clickstream", "products")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users, products and IP addresses, with approximate event counts."""
    return sketches.approx_heavy_hitters(read_table(spark, data_dir, "clickstream"))
