"""Helpers for building small tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import DATABASE_TABLES, EVENT_FIELDS, to_ddl
from shoplake.session import create_local_dataframe

RAW_TABLES = (
    "clickstream",
    "landing_lines",
    *DATABASE_TABLES,
    "promotion_trials",
    "trial_sales",
)

_TIMESTAMP_COLUMNS = {"updated_at": "timestamp_ntz", "arrived_at": "timestamp_ntz"}
_MONEY_TYPE = "decimal(10,2)"
TABLE_SCHEMAS = {
    "clickstream": EVENT_FIELDS | {"arrived_at": "timestamp_ntz"},
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "category_id": "bigint",
        "base_price": "string",
        "cost_price": _MONEY_TYPE,
        "weight": "string",
        **_TIMESTAMP_COLUMNS,
    },
    "shop_orders": {
        "order_id": "bigint",
        "user_id": "bigint",
        "order_date": "timestamp_ntz",
        "total_amount": _MONEY_TYPE,
        "order_status": "string",
        **_TIMESTAMP_COLUMNS,
    },
    "order_items": {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": _MONEY_TYPE,
        **_TIMESTAMP_COLUMNS,
    },
    "inventory": {
        "product_id": "bigint",
        "warehouse_id": "bigint",
        "quantity": "int",
        "reorder_level": "int",
        **_TIMESTAMP_COLUMNS,
    },
    "shop_users": {
        "user_id": "bigint",
        "email": "string",
        "region": "string",
        "signup_date": "date",
        **_TIMESTAMP_COLUMNS,
    },
    "order_promotions": {
        "order_id": "bigint",
        "promotion_id": "bigint",
        "discount_amount": _MONEY_TYPE,
        **_TIMESTAMP_COLUMNS,
    },
    "categories": {
        "category_id": "bigint",
        "category_name": "string",
        "parent_id": "bigint",
        **_TIMESTAMP_COLUMNS,
    },
    "promotions": {
        "promotion_id": "bigint",
        "promo_code": "string",
        "category_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        **_TIMESTAMP_COLUMNS,
    },
    "warehouses": {
        "warehouse_id": "bigint",
        "warehouse_name": "string",
        **_TIMESTAMP_COLUMNS,
    },
    "marketing_channels": {
        "channel_id": "bigint",
        "channel_name": "string",
        "cost_per_visit": _MONEY_TYPE,
        **_TIMESTAMP_COLUMNS,
    },
    "landing_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
        "arrived_at": "timestamp_ntz",
    },
}

START_TIME = datetime(2026, 3, 2)


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor. Skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to `START_TIME`, the Monday on which the handwritten test data starts."""
    return START_TIME + timedelta(**offset)


def at_minute(minute: float | None) -> datetime | None:
    return None if minute is None else at(minutes=minute)


def make_raw_table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a raw table from partial rows. `arrived_at` defaults to `START_TIME` and other columns to null."""
    schema = TABLE_SCHEMAS[table_name]
    rows_with_defaults = [{"arrived_at": START_TIME} | row for row in rows]
    assert all(row.keys() <= schema.keys() for row in rows_with_defaults)
    return create_local_dataframe(
        spark,
        [[row.get(name) for name in schema] for row in rows_with_defaults],
        to_ddl(schema),
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping `key` to one column's value or a tuple of several. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def inject_task_failure(df: DataFrame, column: str, value: object) -> DataFrame:
    """Simulate an executor crash by failing any task that evaluates a row where `column` equals `value`."""
    error_expr = F.raise_error("simulated crash")
    return df.withColumn(
        column, F.when(F.col(column) == value, error_expr).otherwise(F.col(column))
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_sql(folder: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the raw tables in `folder` and any `extra_tables`."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (column.name, "ascending")
        for column in sorted(actual.schema, key=lambda c: c.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            assert _values_equal(left, right), (
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
