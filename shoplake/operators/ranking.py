"""Global and per-group ranking without sorting the full dataset in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.literals import number_array
from shoplake.operators.skew import as_key_list
from shoplake.sources.scratch import materialize


def preview(
    rows: DataFrame, k: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first `k` rows by `order_by`, or `k` arbitrary rows if no ordering is given."""
    return (rows.orderBy(*order_by) if order_by else rows).limit(k)


def top_k(rows: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top `k` rows, ranked in `place`. Each task keeps a local top-k, so only `k` rows are ranked."""
    top_rows = preview(rows, k, order_by).coalesce(1).sortWithinPartitions(*order_by)
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_k_per_group(
    rows: DataFrame, keys: str | Sequence[str], k: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top `k` rows of each group, ranked in `place`.

    Spark applies the limit in each task before the shuffle, so a large group shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_key_list(keys)).orderBy(*order_by)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def with_cumulative_sums(
    rows: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> tuple[DataFrame, dict]:
    """Add a global cumulative sum of each value, and return the result along with the grand totals.

    Rows are evenly range-partitioned and summed within each partition. Each partition is then offset by the
    totals of the preceding ones, which are collected to the driver (one row per partition). Values must not
    be null, and their names must not collide with existing columns.
    """
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    # Range boundaries are resampled on every execution, so materialize the result before reading it twice.
    cumulative = materialize(
        partitioned.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )
    )
    totals = cumulative.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    totals_by_partition = {row["_range"]: row.asDict() for row in totals.collect()}
    ordered_totals = [
        totals_by_partition.get(i, {})
        for i in range(max(totals_by_partition, default=0) + 1)
    ]

    grand_totals = {}
    for name, data_type in cumulative.select(*values).dtypes:
        *offsets, grand_totals[name] = accumulate(
            (total.get(name, 0) for total in ordered_totals), initial=0
        )
        cumulative = cumulative.withColumn(
            name, F.col(name) + number_array(offsets, data_type)[F.col("_range")]
        )
    return cumulative.drop("_range"), grand_totals
