"""View-to-purchase conversion rates per product category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import conversion_rate, is_purchase, is_view
from shoplake.functions.measures import percentage
from shoplake.operators.ranking import top_k
from shoplake.operators.skew import as_key_list, skew_join


def clicks_with_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Join each event to every matching row in `products`. Unmatched events are dropped."""
    return skew_join(events, products, "product_id")


def action_counts(events: DataFrame, group_by: str | Sequence[str]) -> DataFrame:
    """Count `views` and `purchases` per group. Both are zero for a group with only other actions."""
    return events.groupBy(*as_key_list(group_by)).agg(
        F.count_if(is_view()).alias("views"),
        F.count_if(is_purchase()).alias("purchases"),
    )


def category_counts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count `views` and `purchases` per `category_id`, counting an event once per matching product row.

    Both sides are pre-aggregated by product and their counts multiplied, which avoids shuffling individual events.
    """
    product_row_counts = products.groupBy("product_id", "category_id").count()
    return (
        action_counts(events, "product_id")
        .join(product_row_counts, "product_id")
        .groupBy("category_id")
        .agg(
            *(
                F.sum(F.col(name) * F.col("count")).alias(name)
                for name in ("views", "purchases")
            )
        )
    )


def conversion_by_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases per 100 views of each category as `cvr_pct`, to two decimals; null without views."""
    rate = percentage(F.col("purchases"), F.col("views"), scale=2)
    return category_counts(events, products).withColumn("cvr_pct", rate)


def conversion_table(events: DataFrame, products: DataFrame) -> DataFrame:
    """Build the conversion report in its published schema, with an unrounded rate."""
    return category_counts(events, products).select(
        "category_id",
        F.col("views").alias("total_views"),
        F.col("purchases").alias("total_purchases"),
        conversion_rate(),
    )


def top_converting_categories(report: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` rows of `conversion_by_category` by `cvr_pct`, breaking ties by lowest category id."""
    return top_k(
        report, k, [F.desc_nulls_last("cvr_pct"), F.asc_nulls_last("category_id")]
    )
