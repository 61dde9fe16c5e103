"""Stock queries that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics.stock import history, levels, stockouts
from shoplake.periods import FIRST_DAY, LAST_DAY
from shoplake.sources.raw import read_tables


def stock_days_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days sales of inventory per product from current stock and the last 90 days of sales."""
    tables = read_tables(
        spark, data_dir, "products", "inventory", "shop_orders", "order_items"
    )
    return levels.stock_days_on_hand(*tables, last_day=LAST_DAY)


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products to restock in each warehouse, with the warehouse that has the largest surplus."""
    return levels.low_stock_alerts(
        *read_tables(spark, data_dir, "inventory", "warehouses")
    )


def daily_warehouse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day stock per warehouse over the six-month reporting period."""
    tables = read_tables(spark, data_dir, "inventory", "warehouses")
    return history.daily_warehouse_stock(
        *tables, first_day=FIRST_DAY, last_day=LAST_DAY
    )


def stockout_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand during each period in which a product was out of stock in all warehouses."""
    return stockouts.stockout_demand(
        *read_tables(spark, data_dir, "inventory", "clickstream")
    )
