"""Product browsing analytics: PageRank over navigation paths and similarity by audience overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import is_view
from shoplake.functions.nulls import has
from shoplake.operators.graph import page_rank
from shoplake.operators.ordered import time_slices, with_previous
from shoplake.operators.pairs import OverlapRule, overlapping_pairs
from shoplake.sources.scratch import materialize


def build_browsing_edges(events: DataFrame, within: str = "session_id") -> DataFrame:
    """Count direct transitions from product `source` to a different `target` in the same `within` group as `weight`."""
    columns = (within, "timestamp", "product_id")
    product_events = events.filter(has(*columns)).select(*columns)
    return (
        with_previous(
            product_events,
            within,
            ["timestamp", "product_id"],
            time_slices(product_events, within),
        )
        .select(
            F.col("previous.product_id").alias("source"),
            F.col("product_id").alias("target"),
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def product_browse_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank and weighted in-degree in the graph of consecutive views."""
    ranks = page_rank(
        build_browsing_edges(events.filter(is_view())), iterations, damping
    )
    return ranks.withColumnRenamed("node", "product_id")


def similar_products_by_audience(
    events: DataFrame, min_similarity: Fraction = Fraction(3, 10), min_audience: int = 5
) -> DataFrame:
    """Find likely substitutes: product pairs whose viewer sets have Jaccard similarity of at least `min_similarity`."""
    columns = ("product_id", "user_id")
    audiences = materialize(
        events.filter(has(*columns) & is_view()).select(*columns).distinct()
    )
    rule = OverlapRule(min_similarity=min_similarity, min_size=min_audience)
    return overlapping_pairs(audiences, "product_id", "user_id", rule).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("shared_users"),
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias(
            "similarity"
        ),
    )
