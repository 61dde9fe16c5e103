"""Current stock level metrics: days on hand and low-stock alerts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.reports.margins import SLOW_MOVING_DAYS
from shoplake.analytics.sales.lines import get_dated_order_lines
from shoplake.functions.measures import label_by_rules, coalesce_zero, safe_divide
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_products, current_stock
from shoplake.schemas import LINE_TOTAL


def stock_days_on_hand(
    products: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    last_day: date,
    lookback_days: int = 90,
) -> DataFrame:
    """Compute days on hand per product, using the sales rate over the `lookback_days` ending on `last_day`."""
    is_recent = F.col("sale_date").between(
        last_day - timedelta(lookback_days - 1), last_day
    )
    stock = _units_per_product(current_stock(inventory, "quantity"), "stock_units")
    sales = _units_per_product(
        get_dated_order_lines(orders, order_items).filter(is_recent), "units_sold"
    )
    stock_units = coalesce_zero("stock_units")
    units_sold = coalesce_zero("units_sold")
    days_on_hand = safe_divide(stock_units * lookback_days, units_sold)
    statuses = {
        "Out of stock": stock_units == 0,
        "Slow-moving": (units_sold == 0) | (days_on_hand > SLOW_MOVING_DAYS),
    }
    return (
        current_products(products, "cost_price")
        .join(stock, "product_id", "left")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            stock_units.alias("stock_units"),
            (stock_units * F.col("cost_price")).cast(LINE_TOTAL).alias("stock_value"),
            units_sold.alias("units_sold"),
            days_on_hand.alias("days_on_hand"),
            label_by_rules(statuses, "Healthy").alias("status"),
        )
    )


def low_stock_alerts(inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return stock at or below its reorder level, with the warehouse that has the largest surplus of the product."""
    surplus = F.col("quantity").cast("bigint") - F.col("reorder_level")
    stock = current_stock(inventory, "quantity", "reorder_level")
    top_donor = F.min(F.struct((-surplus).alias("lack"), "warehouse_id"))
    donors = (
        stock.filter(surplus > 0)
        .groupBy("product_id")
        .agg(
            top_donor["warehouse_id"].alias("donor_warehouse_id"),
            (-top_donor["lack"]).alias("donor_surplus"),
        )
    )
    alerts = skew_join(
        stock.filter(surplus <= 0), donors, "product_id", "left", profile=inventory
    )
    warehouse_names = warehouses.select("warehouse_id", "warehouse_name")
    return skew_join(
        alerts, warehouse_names, "warehouse_id", "left", profile=inventory
    ).select(
        "product_id",
        "warehouse_id",
        "warehouse_name",
        "quantity",
        "reorder_level",
        (-surplus).alias("shortfall"),
        "donor_warehouse_id",
        "donor_surplus",
    )


def _units_per_product(df: DataFrame, output_col: str) -> DataFrame:
    return (
        df.filter(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias(output_col))
    )
