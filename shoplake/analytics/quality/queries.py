"""Entry points that run the data quality audits on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics.quality import clients, duplicates, integrity, loads, profiling
from shoplake.schemas import DATABASE_TABLES, EVENT_FIELDS, EVENTS_TABLE
from shoplake.sources.raw import read_table, read_tables, read_tables_by_name

_INCREMENTAL_TABLES = (
    "products",
    "shop_users",
    "shop_orders",
    "order_items",
    "order_promotions",
    "inventory",
)


def missed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows missed by a nightly incremental load with a strict high-water mark, per table and day."""
    return loads.missed_rows_audit(
        read_tables_by_name(spark, data_dir, *_INCREMENTAL_TABLES)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that each join between the shop's tables would drop due to null or orphaned foreign keys."""
    return integrity.orphan_references(
        read_tables_by_name(spark, data_dir, EVENTS_TABLE, *DATABASE_TABLES)
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total does not match their lines and discounts, and lines without an order."""
    tables = read_tables(
        spark, data_dir, "shop_orders", "order_items", "order_promotions"
    )
    return integrity.order_total_reconciliation(*tables)


def promotion_misuse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounts applied outside a promotion's date range or for an unknown promotion."""
    tables = read_tables(
        spark, data_dir, "order_promotions", "shop_orders", "promotions"
    )
    return integrity.promotion_misuse_audit(*tables)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to the oldest account with the same email address, flagging later ones as duplicates."""
    return duplicates.duplicate_accounts(read_table(spark, data_dir, "shop_users"))


def resent_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate records from earlier files."""
    return duplicates.resent_landing_files(read_table(spark, data_dir, "landing_lines"))


def clickstream_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and max length of every event field by arrival month."""
    return profiling.profile_columns(
        read_table(spark, data_dir, EVENTS_TABLE), list(EVENT_FIELDS)
    )


def burst_traffic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's peak minute of traffic, flagging event rates too high for a human."""
    return clients.burst_traffic_users(read_table(spark, data_dir, EVENTS_TABLE))


def client_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates and the most frequent error code per operating system and browser."""
    return clients.client_error_rates(read_table(spark, data_dir, EVENTS_TABLE))
