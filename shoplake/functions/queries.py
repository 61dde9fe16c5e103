"""Queries that apply each column expression to the raw table it was designed for."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import casts, measures, times
from shoplake.periods import REPORT_DATE
from shoplake.schemas import PRICE
from shoplake.sources.raw import read_table


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the manually entered price and weight of every product row, including drafts, to numeric types."""
    products = read_table(spark, data_dir, "products").select(
        "product_id", "base_price", "cost_price", "weight"
    )
    return casts.coerce_types(products, {"base_price": PRICE, "weight": "double"})


def inventory_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days of inventory from each product row's price and cost."""
    days = measures.inventory_days(F.col("base_price"), F.col("cost_price"))
    return coerce_types(spark, data_dir).select("product_id", days.alias("days"))


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventory record's quantity as a percentage of its reorder level."""
    cover_pct = measures.percentage(F.col("quantity"), F.col("reorder_level"), scale=2)
    inventory = read_table(spark, data_dir, "inventory")
    return inventory.select(
        "product_id", "warehouse_id", "updated_at", cover_pct.alias("cover_pct")
    )


def label_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each inventory record as `empty`, `low`, `ample` or `unknown`."""
    quantity = F.col("quantity")
    reorder_level = F.col("reorder_level")
    rules = {
        "empty": quantity <= 0,
        "low": quantity <= reorder_level,
        "ample": quantity > reorder_level,
    }
    inventory = read_table(spark, data_dir, "inventory")
    return inventory.select(
        "product_id",
        "warehouse_id",
        "updated_at",
        measures.label_by_rules(rules, "unknown").alias("supply"),
    )


def days_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of every order row in calendar days."""
    age = times.days_since(F.col("order_date"), REPORT_DATE)
    return read_table(spark, data_dir, "shop_orders").select(
        "order_id", "order_status", age.alias("age_days")
    )
