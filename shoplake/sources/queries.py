"""Query entry points that run the lake's read and write operations against a folder of raw tables."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics.reports.segments import rfm_segments
from shoplake.periods import LAST_MONTH_START, REPORT_DATE
from shoplake.sources import csv_files, lake
from shoplake.sources.raw import create_scratch_lake, read_table
from shoplake.sources.scratch import scratch_folder


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events as CSV files and read them back."""
    folder = f"{scratch_folder(spark)}/events"
    csv_files.csv_export(read_table(spark, data_dir, "clickstream"), folder)
    return csv_files.read_export(spark, folder)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders as a bronze table."""
    return lake.table_scan(
        create_scratch_lake(spark, data_dir, "shop_orders").bronze("shop_orders")
    )


def optional_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read inventory from silver, falling back to bronze. Inventory has no silver table, so the fallback applies."""
    inventory_lake = create_scratch_lake(spark, data_dir, "inventory")
    silver_df = lake.optional_table_scan(inventory_lake.silver("inventory"))
    return (
        lake.table_scan(inventory_lake.bronze("inventory"))
        if silver_df is None
        else silver_df
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer segments as the gold table `rfm_segmentation` and read it back."""
    segments_df = rfm_segments(read_table(spark, data_dir, "shop_orders"), REPORT_DATE)
    return lake.publish_gold(segments_df, lake.Lake.scratch(spark), "rfm_segmentation")
