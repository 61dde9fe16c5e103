"""Order lines enriched with order and product attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_lines, current_orders, current_products


def line_amount() -> Column:
    """Return the line amount before discounts, or null if quantity or unit price is null."""
    return F.col("quantity") * F.col("unit_price")


def get_dated_order_lines(
    orders: DataFrame, order_items: DataFrame, *columns: str
) -> DataFrame:
    """Return `order_id`, `product_id`, `quantity`, `columns` and `sale_date` for lines whose order has a date."""
    order_dates = (
        current_orders(orders, "order_date")
        .filter(has("order_date"))
        .select("order_id", F.to_date("order_date").alias("sale_date"))
    )
    lines = current_lines(order_items, "order_id", "product_id", "quantity", *columns)
    return skew_join(lines, order_dates, "order_id", profile=order_items)


def get_order_lines_with_category(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Return `get_dated_order_lines` with the product's current `category_id`, which is null for unknown products."""
    catalog = current_products(products, "category_id")
    return skew_join(
        get_dated_order_lines(orders, order_items, *columns),
        catalog,
        "product_id",
        "left",
        profile=order_items,
    )


def daily_category_units(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum the `units` sold per `category_id` and `sale_date`, using only lines with a positive quantity."""
    return (
        get_order_lines_with_category(orders, order_items, products)
        .filter(F.col("quantity") > 0)
        .groupBy("category_id", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )
