"""Empty and adversarial copies of the raw tables for edge case tests."""

from pathlib import Path

import duckdb

from shoplake.schemas import TABLE_KEYS
from tests.support import RAW_TABLES

_FIXED_TABLES = ("categories", "promotions", "warehouses", "marketing_channels")
# These also have one row per id, and `promotion_trials` has no nulls.
_TRIAL_TABLES = ("promotion_trials", "trial_sales")
_BEYOND_32_BITS = 5_000_000_000

# Skewed columns per table. Each hot key is assigned to about a third of the rows, chosen separately per column.
_HOT_VALUES = {
    "clickstream": {
        "user_id": "17",
        "product_id": "3",
        "session_id": "'hot'",
        "ip": "'198.51.100.1'",
    },
    "products": {"product_id": "3"},
    "shop_users": {"user_id": "17"},
    "shop_orders": {"user_id": "17"},
    "order_items": {"order_id": "5", "product_id": "3"},
    "inventory": {"product_id": "3"},
}

# Edge case values per data type: range limits and boundary values used by queries.
_EXTREME_VALUES = {
    "BIGINT": [str(2**63 - 1), str(-(2**63)), "0", "-1"],
    "INTEGER": [str(2**31 - 1), str(-(2**31)), "0"],
    "DECIMAL(10,2)": ["99999999.99", "-99999999.99", "0", "0.01"],
    "FLOAT": ["nan", "-0.0", "0", "inf", "1e-10"],
    "BOOLEAN": ["true"],
    "VARCHAR": ["", " ", "a\nb", '"', "x\\", ":", "\U0001f600", "\uffee"],
    "DATE": ["1970-01-01", "2026-06-30", "2027-01-31"],
    "TIMESTAMP": [
        *(
            "1899-12-31 23:59:59.999999",
            "1900-01-01",
            "1969-12-31 23:59:59.5",
            "2026-03-08 02:30:00",
            "2031-11-02",
        ),
        *(f"2026-0{month}-01" for month in range(3, 8)),
    ],
}


def write_empty_copy(source_dir: str, output_dir: Path) -> str:
    """Write a copy of each raw table with the same schema and no rows."""
    for table in RAW_TABLES:
        duckdb.read_parquet(f"{source_dir}/{table}.parquet").limit(0).write_parquet(
            f"{output_dir}/{table}.parquet"
        )
    return str(output_dir)


def write_adversarial_copy(source_dir: str, output_dir: Path) -> str:
    """Copy the raw tables with hot keys, extreme values, nulls, duplicates, timestamp ties and missing file lines."""
    for table in RAW_TABLES:
        original = duckdb.read_parquet(f"{source_dir}/{table}.parquet")
        if table == "landing_lines":
            columns = "t.* EXCLUDE (n)"
            copy_count = "if(n % 7 = 1, 0, 1)"
        else:
            fields = zip(original.columns, map(str, original.types), strict=True)
            columns = ", ".join(
                f"{_adversarial_value_sql(table, name, data_type)} AS {name}"
                for name, data_type in fields
            )
            is_unique = table in _FIXED_TABLES + _TRIAL_TABLES
            copy_count = (
                "1"
                if is_unique
                else "CASE WHEN n = 20 THEN 60 WHEN n % 9 = 0 THEN 2 ELSE 1 END"
            )
        query = f"SELECT {columns} FROM (SELECT *, row_number() OVER () AS n FROM original) t, range({copy_count})"
        original.query("original", query).write_parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


def _adversarial_value_sql(table: str, column: str, data_type: str) -> str:
    expr = f"t.{column}"
    is_key = column in TABLE_KEYS.get(table, ())
    if column == "arrived_at":
        # Versions of the same id must have distinct arrival times, unless they are exact duplicates.
        return f"{expr} + to_microseconds(n)" if table in TABLE_KEYS else expr
    if column in _HOT_VALUES.get(table, {}):
        expr = f"if(hash(n, '{column}') % 3 = 0, {_HOT_VALUES[table][column]}, {expr})"
    if column.endswith("_id") and column != "session_id":
        expr = f"{expr} + {_BEYOND_32_BITS}"
    if table == "promotion_trials" or column == "sale_id":
        return expr
    if column == "timestamp":
        expr = f"time_bucket(INTERVAL 1 MINUTE, {expr}) + to_milliseconds(if(n % 5 = 0, n % 1000, 0))"
    if not (is_key and table in _FIXED_TABLES):
        extremes = [
            f"'{extreme}'::{data_type}" for extreme in _EXTREME_VALUES[data_type]
        ]
        expr = f"if(hash(n || '{column}') % 10 = 0, [{', '.join(extremes)}][1 + n % {len(extremes)}], {expr})"
    return (
        expr
        if is_key and table != "products"
        else f"if(hash('{column}' || n) % 10 = 0, NULL, {expr})"
    )
