"""Queries that apply the generic operators to a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import cleaning, layout, ranking, versions
from shoplake.schemas import EVENT_FIELDS, EVENTS_TABLE
from shoplake.session import estimate_task_count
from shoplake.sources.lake import Lake, replace_and_scan
from shoplake.sources.raw import read_table

# Below this file count, data skipping does little for lookups on either clustering key.
_MIN_CLUSTERED_FILES = 32


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a non-null ID, with price and weight cast to numeric types."""
    return cleaning.clean_products(read_table(spark, data_dir, "products"))


def clean_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-null user ID."""
    return cleaning.clean_clickstream(read_table(spark, data_dir, EVENTS_TABLE)).select(
        *EVENT_FIELDS
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five orders by total amount, using the latest version of each."""
    orders = versions.current_orders(
        read_table(spark, data_dir, "shop_orders"), "user_id", "total_amount"
    )
    return ranking.preview(
        orders, order_by=[F.desc_nulls_last("total_amount"), "order_id"]
    )


def zorder_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events Z-ordered by user and product, and report which file contains each user-product pair."""
    events = clean_clickstream(spark, data_dir)
    keys = ["user_id", "product_id"]
    num_files = max(estimate_task_count(events), _MIN_CLUSTERED_FILES)
    clustered = layout.zorder_cluster(events, keys, num_files, keep_together=True)
    silver_df = replace_and_scan(clustered, Lake.scratch(spark).silver(EVENTS_TABLE))
    return layout.file_index(silver_df, keys).select(
        *keys, F.col("count").alias("events"), "file_no"
    )
