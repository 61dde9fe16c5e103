"""Entry points that train and apply each model on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.models import (
    clusters,
    demand,
    propensity,
    recommendations,
    repeat_orders,
    trials,
    uplift,
)
from shoplake.periods import (
    FORECAST_START,
    LAST_MONTH_START,
    REPORT_DATE,
    TRAINING_CUTOFF,
)
from shoplake.sources.raw import read_table, read_tables


def session_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent session's purchase probability from its first event."""
    return propensity.session_purchase_propensity(
        read_table(spark, data_dir, "clickstream"), TRAINING_CUTOFF
    )


def repeat_order_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of a repeat order in the last month, based on earlier months."""
    return repeat_orders.repeat_order_prediction(
        read_table(spark, data_dir, "shop_orders"), LAST_MONTH_START
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value."""
    return clusters.rfm_clusters(
        read_table(spark, data_dir, "shop_orders"), REPORT_DATE
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each user."""
    return recommendations.product_recommendations(
        read_table(spark, data_dir, "clickstream"), TRAINING_CUTOFF
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily units per category, alongside actual sales."""
    tables = read_tables(spark, data_dir, "shop_orders", "order_items", "products")
    return demand.category_demand_forecast(*tables, start=FORECAST_START)


def promotion_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's incremental demand and profit by customer segment."""
    table_names = (
        "promotions",
        "order_promotions",
        "shop_orders",
        "order_items",
        "products",
        "shop_users",
    )
    return uplift.promotion_uplift_model(*read_tables(spark, data_dir, *table_names))


def promotion_trial_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's incremental profit per offer from randomized trials, by customer segment."""
    table_names = ("promotion_trials", "trial_sales", "products", "shop_orders")
    return trials.promotion_trial_uplift(*read_tables(spark, data_dir, *table_names))
