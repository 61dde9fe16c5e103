"""Entry points that run the sales analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics.sales import (
    baskets,
    facts,
    fulfillment,
    prices,
    promotions,
    revenue,
)
from shoplake.periods import LAST_DAY
from shoplake.sources.lake import Lake, publish_gold, replace_and_scan
from shoplake.sources.raw import read_table, read_tables


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily units and revenue per category, with a rolling seven-day total."""
    return revenue.daily_category_revenue(
        *read_tables(spark, data_dir, "shop_orders", "order_items", "products")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable products in each category."""
    return revenue.top_products_per_category(
        *read_tables(spark, data_dir, "order_items", "products")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes for inventory planning."""
    return revenue.product_abc_classes(read_table(spark, data_dir, "order_items"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with their lift."""
    return baskets.products_bought_together(read_table(spark, data_dir, "order_items"))


def promotion_order_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order profit for each promotion and for orders without a promotion."""
    table_names = (
        "shop_orders",
        "order_items",
        "order_promotions",
        "products",
        "promotions",
    )
    return promotions.promotion_order_profit(
        *read_tables(spark, data_dir, *table_names)
    )


def promotion_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold during each promotion with the preceding period of equal length."""
    tables = read_tables(
        spark, data_dir, "promotions", "shop_orders", "order_items", "products"
    )
    return promotions.promotion_sales_lift(*tables, open_end=LAST_DAY)


def order_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries, returns, cancellations and time to ship and deliver, by order month."""
    return fulfillment.order_fulfillment(read_table(spark, data_dir, "shop_orders"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver product price history table and read it back."""
    history = prices.product_price_history(read_table(spark, data_dir, "products"))
    return replace_and_scan(
        history, Lake.scratch(spark).silver("product_price_history")
    )


def gold_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gold sales fact table (order lines with cost, discount and profit) and read it back."""
    tables = read_tables(
        spark, data_dir, "order_items", "shop_orders", "order_promotions", "products"
    )
    return publish_gold(facts.sales_fact(*tables), Lake.scratch(spark), "sales")
