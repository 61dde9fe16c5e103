"""Running counts by event time. Late events are never dropped: they are merged into their stored window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplake.analytics.reports.conversion import action_counts
from shoplake.functions.events import conversion_rate, is_purchase, is_view
from shoplake.functions.measures import sum_columns
from shoplake.functions.nulls import has
from shoplake.functions.times import Grain, hour_start, month_start
from shoplake.operators.ranking import top_k_per_group
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_products
from shoplake.sources.merge import merge_into
from shoplake.sources.scratch import materialize
from shoplake.sources.table import Batch, Table
from shoplake.streaming.runner import for_each_batch, merge_stream

# Sliding window for trending products: the slide interval in hours, and the window length in slides.
SLIDE_HOURS = 6
SLIDES_PER_WINDOW = 4


def track_category_conversion(
    events: DataFrame, products: DataFrame, table: Table
) -> DataStreamWriter:
    """Maintain views, purchases and conversion rate per `hour_start` and `category_id` in `table`."""
    catalog = materialize(current_products(products, "category_id"))
    funnel_events = events.filter(
        has("user_id", "product_id", "timestamp") & (is_view() | is_purchase())
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        counts = action_counts(
            skew_join(batch_df, catalog, "product_id"), ["hour_start", "category_id"]
        )
        merge_into(
            counts,
            table,
            month_start("hour_start"),
            _aggregate_hourly_conversion,
            batch,
            profile=batch_df,
        )

    hourly_events = funnel_events.select(
        hour_start("timestamp").alias("hour_start"), "product_id", "action"
    )
    return for_each_batch(hourly_events, table, process_batch)


def track_product_views(
    events: DataFrame, table: Table, grain: Grain = F.to_date
) -> DataStreamWriter:
    """Maintain views per product and `step_start` in `table`. Each view is counted once, although windows overlap."""
    views = events.filter(has("product_id", "timestamp") & is_view()).select(
        hour_start("timestamp", SLIDE_HOURS).alias("step_start"),
        "product_id",
        F.lit(1).cast("bigint").alias("views"),
    )
    return merge_stream(views, table, grain("step_start"), _aggregate_product_views)


def trending_products(product_views: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products by views per 24-hour sliding window, from the output of `track_product_views`."""
    window_starts = [
        F.col("step_start") - timedelta(hours=SLIDE_HOURS * offset)
        for offset in range(SLIDES_PER_WINDOW)
    ]
    windowed_views = (
        product_views.withColumn("period_start", F.explode(F.array(*window_starts)))
        .groupBy("period_start", "product_id")
        .agg(*sum_columns("views"))
    )
    ranked = top_k_per_group(
        windowed_views, "period_start", k, [F.desc("views"), "product_id"]
    )
    return ranked.select("period_start", "place", "product_id", "views")


def _aggregate_hourly_conversion(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("hour_start", "category_id")
        .agg(*sum_columns("views", "purchases"))
        .select("*", conversion_rate())
    )


def _aggregate_product_views(views: DataFrame) -> DataFrame:
    return views.groupBy("step_start", "product_id").agg(*sum_columns("views"))
