"""Deduplication of versioned tables to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.operators.cleaning import clean_products
from shoplake.operators.skew import as_key_list
from shoplake.schemas import ARRIVED_AT, TABLE_KEYS, UPDATED_AT


def current_rows(
    versions: DataFrame, keys: str | Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the most recently updated record for each non-null key, with `columns` (all by default).

    Null update timestamps rank lowest, and ties go to the latest arrival time if the table has one. This uses
    an aggregation, so a key's versions and duplicates are combined map-side before the shuffle.
    """
    keys = as_key_list(keys)
    output_cols = versions.columns if columns is None else [*keys, *columns]
    recency_cols = (
        [UPDATED_AT, ARRIVED_AT] if ARRIVED_AT in versions.columns else [UPDATED_AT]
    )
    sort_cols = [
        name for name in dict.fromkeys(recency_cols + output_cols) if name not in keys
    ]
    latest = (
        versions.filter(has(*keys))
        .groupBy(*keys)
        .agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    )
    return latest.select(*keys, "_winner.*").select(*output_cols)


def current_products(products: DataFrame, *columns: str) -> DataFrame:
    """Return `product_id` and `columns` from each product's latest record, with numeric price and weight."""
    return clean_products(current_rows(products, TABLE_KEYS["products"], columns))


def current_users(users: DataFrame, *columns: str) -> DataFrame:
    """Return `user_id` and `columns` from each user's latest record."""
    return current_rows(users, TABLE_KEYS["shop_users"], columns)


def current_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return `order_id` and `columns` from each order's latest record."""
    return current_rows(orders, TABLE_KEYS["shop_orders"], columns)


def current_lines(order_items: DataFrame, *columns: str) -> DataFrame:
    """Return `order_item_id` and `columns` from each order line's latest record."""
    return current_rows(order_items, TABLE_KEYS["order_items"], columns)


def current_discounts(order_promotions: DataFrame) -> DataFrame:
    """Return the latest `discount_amount` per `order_id` and `promotion_id`."""
    return current_rows(
        order_promotions, TABLE_KEYS["order_promotions"], ["discount_amount"]
    )


def current_stock(inventory: DataFrame, *columns: str) -> DataFrame:
    """Return `product_id`, `warehouse_id` and `columns` from the latest record per product and warehouse."""
    return current_rows(inventory, TABLE_KEYS["inventory"], columns)
