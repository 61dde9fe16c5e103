"""Entry points that run the business reports and their intermediate steps on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics.reports import conversion, margins, segments, touches
from shoplake.operators.cleaning import clean_clickstream, clean_products
from shoplake.operators.versions import current_products
from shoplake.periods import REPORT_DATE
from shoplake.sources.raw import read_table

_EVENT_COLUMNS = (
    "timestamp",
    "user_id",
    "product_id",
    "action",
    "channel_id",
    "session_id",
)


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per 100 views for each product category."""
    return conversion.conversion_by_category(
        _events(spark, data_dir), _products(spark, data_dir)
    )


def top_converting_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories with the highest conversion rate."""
    return conversion.top_converting_categories(conversion_by_category(spark, data_dir))


def conversion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded conversion rate per category in the published schema."""
    return conversion.conversion_table(
        _events(spark, data_dir), _products(spark, data_dir)
    )


def clicks_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with the product's current name, category and price, dropping unmatched events."""
    catalog = current_products(
        read_table(spark, data_dir, "products"),
        "product_name",
        "category_id",
        "base_price",
    )
    return conversion.clicks_with_products(_events(spark, data_dir), catalog)


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and purchases per product."""
    return conversion.action_counts(_events(spark, data_dir), "product_id")


def purchase_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers as VIP or Standard based on their purchase events."""
    return segments.purchase_segments(_events(spark, data_dir))


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase events of identified users."""
    return segments.purchase_events(_events(spark, data_dir))


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's purchase event count and total value, using a fixed value per event."""
    return segments.purchase_totals(purchase_events(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers as VIP, Loyal or Standard based on all their order rows."""
    return segments.rfm_segments(
        read_table(spark, data_dir, "shop_orders"), REPORT_DATE
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's latest order time, order row count and total amount."""
    return segments.order_totals(read_table(spark, data_dir, "shop_orders"))


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean profit of low-priced products with that of all other products."""
    return margins.promotion_impact(_products(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, cost and profit of every product row."""
    return margins.product_margin(_products(spark, data_dir))


def average_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean profit across its versions."""
    return margins.average_profit(product_margin(spark, data_dir), "product_id")


def inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days sales of inventory from price and cost, flagging slow-moving products."""
    return margins.inventory_health(_products(spark, data_dir))


def slowest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product rows with the highest days sales of inventory."""
    return margins.slowest_products(inventory_health(spark, data_dir))


def touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each user's first-touch channel with every channel they have used."""
    return touches.touch_attribution(_events(spark, data_dir))


def final_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's overall first-touch and last-touch channels."""
    return touches.touch_attribution(_events(spark, data_dir), final=True)


def event_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with the user's first-touch and last-touch channels as of the event time."""
    return touches.event_touches(_events(spark, data_dir))


def attributable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that have an identified user and a channel."""
    return touches.attributable_events(_events(spark, data_dir))


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every touch with the user's first-touch channel."""
    return touches.first_touch(attributable_events(spark, data_dir))


def running_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its channel, forward-filled from the user's latest touch if missing."""
    return touches.running_last_touch(_events(spark, data_dir))


def distinct_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct attribution states, including the unattributed state before any touch."""
    return touches.attribution_states(_events(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_clickstream(read_table(spark, data_dir, "clickstream")).select(
        *_EVENT_COLUMNS
    )


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_products(read_table(spark, data_dir, "products"))
