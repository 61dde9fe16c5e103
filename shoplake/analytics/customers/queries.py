"""Entry points that run the customer analytics on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics.customers import households, profiles, retention, rfm
from shoplake.periods import LAST_QUARTER_START, REPORT_DATE
from shoplake.sources.lake import Lake, publish_gold
from shoplake.sources.raw import read_table, read_tables


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by quintile (1 to 5) on recency, frequency and monetary value."""
    return rfm.rfm_quintile_scores(
        read_table(spark, data_dir, "shop_orders"), REPORT_DATE
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments over the last quarter."""
    return rfm.rfm_segment_migration(
        read_table(spark, data_dir, "shop_orders"), LAST_QUARTER_START, REPORT_DATE
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each monthly signup cohort that ordered in each month since signup."""
    return retention.cohort_retention(
        *read_tables(spark, data_dir, "shop_users", "shop_orders")
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    return retention.rolling_active_users(read_table(spark, data_dir, "clickstream"))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer profiles with order and clickstream metrics to the gold layer and return the stored table."""
    tables = read_tables(
        spark, data_dir, "shop_users", "shop_orders", "clickstream", "products"
    )
    return publish_gold(
        profiles.customer_profile(*tables), Lake.scratch(spark), "customer_profile"
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households by shared sessions or IP addresses, ignoring widely shared ones."""
    return households.linked_user_groups(read_table(spark, data_dir, "clickstream"))
