"""Current stock levels from a stream of inventory counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplake.operators.versions import current_stock
from shoplake.schemas import ARRIVED_AT, UPDATED_AT
from shoplake.sources.table import Table
from shoplake.streaming.runner import accumulate_stream


def track_stock_levels(counts: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain the latest count per product and warehouse in `table`. Read it with `stock_levels`.

    An older count that arrives late never replaces a newer one.
    """
    return accumulate_stream(counts, table, stock_levels)


def stock_levels(counts: DataFrame) -> DataFrame:
    """Return the latest count per product and warehouse, flagged `is_low` when at or below the reorder level."""
    levels = current_stock(counts, "quantity", "reorder_level", UPDATED_AT, ARRIVED_AT)
    return levels.withColumn("is_low", F.col("quantity") <= F.col("reorder_level"))
