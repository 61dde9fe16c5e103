"""Profit and inventory turnover estimates based only on catalog list price and cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.measures import exact_mean, inventory_days, label_by_rules
from shoplake.operators.ranking import top_k
from shoplake.operators.skew import as_key_list

# A product is classified as discounted below this price, and as slow-moving above this many days of inventory.
DISCOUNT_PRICE_THRESHOLD = 500
SLOW_MOVING_DAYS = 100


def product_margin(products: DataFrame) -> DataFrame:
    """Return each product row's price, cost and `profit`. Profit is null if price or cost is null."""
    profit = F.col("base_price") - F.col("cost_price")
    return products.select(
        "product_id", "product_name", "base_price", "cost_price", profit.alias("profit")
    )


def average_profit(margins: DataFrame, group_by: str | Sequence[str]) -> DataFrame:
    """Compute the unweighted mean of non-null profits per group as `avg_profit`."""
    return margins.groupBy(*as_key_list(group_by)).agg(
        exact_mean("profit").alias("avg_profit")
    )


def promotion_impact(
    products: DataFrame, price_threshold: int = DISCOUNT_PRICE_THRESHOLD
) -> DataFrame:
    """Compute the mean profit of the `Discounted` price band and of all other (`Normal`) products.

    The band is based on list price only. For actual promotions, see `analytics.sales.promotions`.
    """
    price_band = label_by_rules(
        {"Discounted": F.col("base_price") < price_threshold}, "Normal"
    )
    return average_profit(
        product_margin(products).withColumn("is_promo", price_band), "is_promo"
    )


def inventory_health(
    products: DataFrame, annual_units: int = 5, dsi_threshold: int = SLOW_MOVING_DAYS
) -> DataFrame:
    """Estimate days sales of inventory (`dsi`) and a `status` per product row, assuming `annual_units` sold per year.

    This uses no stock or sales data. For the measured value, see `analytics.stock.levels`.
    """
    dsi = inventory_days(F.col("base_price"), F.col("cost_price"), annual_units)
    status = label_by_rules({"Slow-moving": F.col("dsi") > dsi_threshold}, "Healthy")
    return products.select("product_id", "product_name", dsi.alias("dsi")).withColumn(
        "status", status
    )


def slowest_products(report: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` rows of `inventory_health` with the highest `dsi`, breaking ties by name, then id."""
    return top_k(
        report,
        k,
        [F.desc_nulls_last("dsi"), F.asc_nulls_last("product_name"), "product_id"],
    )
