"""Historical end-of-day stock snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.measures import coalesce_zero, sum_columns
from shoplake.functions.nulls import has
from shoplake.operators.versions import current_rows
from shoplake.schemas import UPDATED_AT


def daily_warehouse_stock(
    inventory: DataFrame, warehouses: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the `products` counted to date, their `units` and the `out_of_stock` count per warehouse and day.

    A stock count is valid until the next one. Instead of being forward-filled to every day, each count is converted
    to a delta from the previous count, and the deltas are cumulatively summed by date for each warehouse.
    """
    stock_counts = inventory.filter(
        has("quantity") & (F.to_date(UPDATED_AT) <= last_day)
    ).withColumn("stock_date", F.greatest(F.to_date(UPDATED_AT), F.lit(first_day)))
    closing_stock = current_rows(
        stock_counts, ["product_id", "warehouse_id", "stock_date"], ["quantity"]
    )
    # Each window partition has at most one row per day in the date range.
    product_window = Window.partitionBy("product_id", "warehouse_id").orderBy(
        "stock_date"
    )
    current_metrics = _stock_level_metrics(F.col("quantity"))
    previous_metrics = _stock_level_metrics(F.col("previous"))
    daily_deltas = (
        closing_stock.withColumn("previous", F.lag("quantity").over(product_window))
        .withColumns(
            {
                name: current_metrics[name] - previous_metrics[name]
                for name in current_metrics
            }
        )
        .groupBy("warehouse_id", "stock_date")
        .agg(*sum_columns(*current_metrics))
    )
    date_spine = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    cumulative_window = Window.partitionBy("warehouse_id").orderBy("stock_date")
    return (
        warehouses.select("warehouse_id", date_spine.alias("stock_date"))
        .join(daily_deltas, ["warehouse_id", "stock_date"], "left")
        .withColumns(
            {
                name: coalesce_zero(F.sum(name).over(cumulative_window))
                for name in current_metrics
            }
        )
    )


def _stock_level_metrics(quantity: Column) -> dict[str, Column]:
    """Return a product's contribution to each warehouse metric; all zero if `quantity` is null (not yet counted)."""
    return {
        "products": quantity.isNotNull().cast("int"),
        "units": F.greatest(quantity, F.lit(0)),
        "out_of_stock": F.when(quantity <= 0, 1).otherwise(0),
    }
