"""Entry points that run the marketing analytics on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics.marketing import attribution, campaigns, markov, reach
from shoplake.sources.lake import Lake, publish_gold
from shoplake.sources.raw import read_table, read_tables


def first_last_touch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers by the first-touch and last-touch channels of their first purchase."""
    return attribution.first_last_touch_matrix(
        read_table(spark, data_dir, "clickstream")
    )


def order_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its first-touch and last-touch channels within a 30-day lookback window."""
    return attribution.order_touch_attribution(
        *read_tables(spark, data_dir, "shop_orders", "clickstream")
    )


def multi_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and time-decay conversion credit per channel."""
    return attribution.multi_touch_credit(read_table(spark, data_dir, "clickstream"))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's conversion credit from its Markov removal effect."""
    return markov.markov_channel_attribution(read_table(spark, data_dir, "clickstream"))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions and conversion rate per campaign and referrer host."""
    return campaigns.campaign_performance(read_table(spark, data_dir, "clickstream"))


def channel_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's return on ad spend from the revenue of the users it acquired."""
    tables = read_tables(
        spark, data_dir, "marketing_channels", "clickstream", "shop_orders"
    )
    return campaigns.channel_return_on_spend(*tables)


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily HyperLogLog sketches and use them to estimate distinct users per channel and month, with totals."""
    sketches = reach.daily_reach_sketches(read_table(spark, data_dir, "clickstream"))
    return reach.monthly_reach(
        publish_gold(sketches, Lake.scratch(spark), "daily_channel_reach")
    )
