"""Queries that run the pipeline jobs in a scratch lake, using a directory of raw tables as the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.periods import LAST_QUARTER_START, REPORT_DATE
from shoplake.plans import erasure, gold, landing
from shoplake.plans.silver import SILVER_RULES, build_silver
from shoplake.schemas import EVENT_FIELDS, EVENTS_TABLE
from shoplake.session import create_local_dataframe, run_concurrently
from shoplake.sources.lake import Lake, overwrite_evolving, table_scan
from shoplake.sources.landing import detect_header_drift
from shoplake.sources.raw import create_scratch_lake, read_table, read_tables_by_name

# Files in this directory are streamed into bronze with columns mapped by position.
_STREAMED_FOLDER = "input/"


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all silver tables and report the rows dropped and values nulled by cleaning in each."""
    rows = [
        (
            rebuild.table_name,
            rebuild.bronze_rows,
            rebuild.silver_rows,
            rebuild.dropped_rows,
            rebuild.nulled_values,
        )
        for rebuild in build_silver(create_scratch_lake(spark, data_dir, *SILVER_RULES))
    ]
    schema = "table_name string, bronze_rows bigint, silver_rows bigint, dropped_rows bigint, nulled_values bigint"
    return create_local_dataframe(spark, rows, schema)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the silver products table, typed and clustered by category."""
    return _rebuild_and_read(spark, data_dir, "products")


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the silver events table, filtered to non-null users and clustered by user and product."""
    return _rebuild_and_read(spark, data_dir, EVENTS_TABLE).select(*EVENT_FIELDS)


def gold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five daily reports from stored silver tables in one job and return them in long format."""
    lake = _build_silver_lake(spark, data_dir, EVENTS_TABLE, "products")
    return gold.union_reports(gold.run_reports(lake))


def gold_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the conversion rate and RFM segmentation tables, and return the published conversion rate table."""
    lake = _build_silver_lake(spark, data_dir, EVENTS_TABLE, "products", "shop_orders")
    return gold.publish_gold_tables(lake, REPORT_DATE)["conversion_rate"]


def dormant_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers inactive in the last quarter from a copy of the tables, and return per-table counts."""
    lake = Lake.scratch(spark)
    tables = read_tables_by_name(spark, data_dir, *erasure.PERSONAL_TABLES)
    run_concurrently(
        spark, lambda name: overwrite_evolving(tables[name], lake.bronze(name)), tables
    )
    build_silver(lake, {name: SILVER_RULES[name] for name in tables})
    schema = "layer string, table_name string, rows_before long, rows_after long, anonymous_rows long, users long"
    return create_local_dataframe(
        spark, erasure.erase_dormant_accounts(lake, LAST_QUARTER_START).tables, schema
    )


def mixed_layout_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files into one events table, mapping columns by each file's header, and return it."""
    table = Lake.scratch(spark).bronze("landed_events")
    landing.load_mixed_layouts(read_table(spark, data_dir, "landing_lines"), table)
    return table_scan(table)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines of the streamed files that would silently lose values, and return them with the reason."""
    lake = Lake.scratch(spark)
    lines = read_table(spark, data_dir, "landing_lines").filter(
        F.col("file_path").startswith(_STREAMED_FOLDER)
    )
    landing.quarantine_bad_lines(
        lines, lake.bronze("accepted_lines"), lake.bronze("quarantined_lines")
    )
    return table_scan(lake.bronze("quarantined_lines"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between each landing file's header and the expected positional schema."""
    return detect_header_drift(read_table(spark, data_dir, "landing_lines"))


def _rebuild_and_read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return table_scan(
        _build_silver_lake(spark, data_dir, table_name).silver(table_name)
    )


def _build_silver_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    lake = create_scratch_lake(spark, data_dir, *table_names)
    build_silver(lake, {name: SILVER_RULES[name] for name in table_names})
    return lake
