"""Tests that clustering changes the file layout without changing the data."""

import time

import pytest
from pyspark.sql import functions as F

from shoplake.operators import queries
from shoplake.operators.layout import zorder_cluster
from tests.support import (
    assert_same_rows,
    to_multiset,
    data_dir,
    get_physical_plan,
    run_duckdb_sql,
)


def compute_avg_file_scan_fraction(layout_pdf, column):
    """Return the fraction of files whose min/max range of `column` contains an ID, averaged over distinct IDs."""
    non_null_pdf = layout_pdf.dropna(subset=column)
    ranges = non_null_pdf.groupby("file_no")[column].agg(["min", "max"]).to_numpy()
    ids = non_null_pdf[column].unique()[:, None]
    return ((ranges[:, 0] <= ids) & (ids <= ranges[:, 1])).sum(
        axis=1
    ).mean() / layout_pdf.file_no.nunique()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_lookups_by_either_key_skip_most_files(spark, size):
    layout = queries.zorder_cluster(spark, data_dir(size)).toArrow()
    expected_sql = "SELECT user_id, product_id, count(*) AS events FROM clickstream WHERE user_id IS NOT NULL GROUP BY ALL"
    assert_same_rows(
        layout.drop_columns("file_no"), run_duckdb_sql(data_dir(size), expected_sql)
    )

    layout_pdf = layout.to_pandas()
    assert layout_pdf.file_no.nunique() >= 16
    assert (
        layout_pdf.groupby("file_no").events.sum().max() <= layout_pdf.events.sum() / 5
    )
    assert compute_avg_file_scan_fraction(layout_pdf, "user_id") <= 0.45
    assert compute_avg_file_scan_fraction(layout_pdf, "product_id") <= 0.45


def test_zorder_handles_large_ids_outliers_and_nulls(spark):
    id_col = F.col("id")
    df = spark.range(4096).select(
        F.when(id_col % 64 == 0, 2**62).otherwise(id_col % 64 - 30).alias("a"),
        F.when(id_col % 50 != 0, F.floor(id_col / 64) + 2**62).alias("b"),
    )
    clustered_df = zorder_cluster(df, ["a", "b"], files=32)
    assert to_multiset(clustered_df) == to_multiset(df)
    # Subtract the offset: pandas stores integer columns with nulls as floats, which lose precision on large IDs.
    layout_pdf = clustered_df.withColumns(
        {"file_no": F.spark_partition_id(), "b": F.col("b") - 2**62}
    ).toPandas()
    assert (
        max(
            compute_avg_file_scan_fraction(layout_pdf, "a"),
            compute_avg_file_scan_fraction(layout_pdf, "b"),
        )
        <= 0.45
    )


@pytest.mark.parametrize("columns", [["a"], ["a", "b"]])
def test_hot_key_is_split_across_files(spark, columns):
    key = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))
    df = spark.range(8000).select("id", key.alias("a"), key.alias("b"))
    partition_sizes = to_multiset(
        zorder_cluster(df, columns, files=16).select(F.spark_partition_id())
    )
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 1000


def test_planning_800_000_files_is_fast_and_avoids_range_sampling(spark):
    df = spark.range(200_000).select(
        F.xxhash64("id").alias("a"), F.hash("id").alias("b")
    )
    start_time = time.monotonic()
    plan = get_physical_plan(zorder_cluster(df, ["a", "b"], files=800_000))
    assert time.monotonic() - start_time < 30
    assert (
        "800000" in plan and "rangepartitioning" not in plan and "from_json" not in plan
    )


def test_single_string_column_is_range_partitioned(spark):
    df = spark.range(400).select(F.col("id").cast("string").alias("name"))
    assert [
        row.name for row in zorder_cluster(df, ["name"], files=4).collect()
    ] == sorted(map(str, range(400)))
