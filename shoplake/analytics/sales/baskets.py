"""Market basket analysis for bundling and cross-selling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.operators.pairs import OverlapRule, overlapping_pairs
from shoplake.operators.versions import current_lines
from shoplake.sources.scratch import materialize


def products_bought_together(order_items: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return every product pair that co-occurs in at least `min_baskets` orders, regardless of order size.

    `lift` is the ratio of observed co-occurrences to those expected if the two products sold independently.
    """
    basket_items = materialize(
        current_lines(order_items, "order_id", "product_id", "quantity")
        .filter(has("order_id", "product_id") & (F.col("quantity") > 0))
        .select("order_id", "product_id")
        .distinct()
    )
    basket_count = basket_items.agg(
        F.count_distinct("order_id").cast("double")
    ).scalar()
    return overlapping_pairs(
        basket_items, "product_id", "order_id", OverlapRule(min_shared=min_baskets)
    ).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("together"),
        F.col("size_a").alias("baskets_a"),
        F.col("size_b").alias("baskets_b"),
        (
            F.col("shared")
            * basket_count
            / (F.col("size_a").cast("double") * F.col("size_b"))
        ).alias("lift"),
    )
