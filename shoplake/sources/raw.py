"""Readers for a folder of raw shop tables: Parquet exports named `<table>.parquet`, or a lake's bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake, adopt_parquet, adopt_table, optional_table_scan
from shoplake.sources.table import Table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `name` as a lake table, falling back to its Parquet export."""
    df = optional_table_scan(Table(spark, f"{data_dir}/{name}"))
    return spark.read.parquet(_export_path(data_dir, name)) if df is None else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Return the named tables in the given order, listing their files concurrently."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables into a dict keyed by table name."""
    return dict(zip(names, read_tables(spark, data_dir, *names), strict=True))


def create_scratch_lake(spark: SparkSession, data_dir: str, *names: str) -> Lake:
    """Create a scratch lake and register the named raw tables as bronze tables, without copying data."""
    lake = Lake.scratch(spark)

    def register_bronze_table(name: str) -> None:
        source_table = Table(spark, f"{data_dir}/{name}")
        if source_table.current().exists:
            adopt_table(source_table, lake.bronze(name))
        else:
            adopt_parquet(_export_path(data_dir, name), lake.bronze(name))

    run_concurrently(spark, register_bronze_table, names)
    return lake


def _export_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
