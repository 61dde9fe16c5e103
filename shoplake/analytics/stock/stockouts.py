"""Periods in which a product was out of stock in all warehouses, and the demand during those periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import is_cart, is_purchase, is_view
from shoplake.functions.measures import coalesce_zero, sum_if
from shoplake.functions.nulls import has
from shoplake.operators.ordered import (
    COPIES,
    RunningAggregate,
    as_of_join,
    time_slices,
    with_previous,
    with_running_aggregates,
)
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_rows
from shoplake.schemas import UPDATED_AT
from shoplake.sources.scratch import materialize


def stockout_periods(inventory: DataFrame) -> DataFrame:
    """Find contiguous periods in which a product had inventory records but no warehouse's latest quantity was above 0.

    Each period is the half-open interval [`out_from`, `out_until`), with a null `out_until` if it is ongoing.
    Records with a null timestamp or quantity are ignored. Each remaining record is converted to a delta in the
    number of warehouses with stock.
    """
    valid_inventory = inventory.filter(has(UPDATED_AT, "quantity"))
    stock_key = ["product_id", "warehouse_id"]
    slices = time_slices(valid_inventory, "product_id", UPDATED_AT)
    levels = current_rows(valid_inventory, [*stock_key, UPDATED_AT], ["quantity"])
    in_stock_flags = levels.select(
        *stock_key, UPDATED_AT, (F.col("quantity") > 0).cast("int").alias("stocked")
    )
    deltas = (
        with_previous(in_stock_flags, stock_key, [UPDATED_AT, "stocked"], slices)
        .groupBy("product_id", UPDATED_AT)
        .agg(
            F.sum(F.col("stocked") - coalesce_zero("previous.stocked")).alias("change")
        )
    )
    aggs = {
        "shelves": RunningAggregate(F.sum, F.col("change")),
        "moment_no": RunningAggregate(F.sum, F.lit(1)),
    }
    is_stockout = F.col("shelves") == 0
    was_stockout = (F.col("moment_no") > 1) & (F.col("shelves") == F.col("change"))
    transitions = with_running_aggregates(
        deltas, "product_id", UPDATED_AT, slices, **aggs
    ).filter(is_stockout != was_stockout)
    next_transition = RunningAggregate(
        F.min, F.col(UPDATED_AT), backward=True, exclusive=True
    )
    periods = with_running_aggregates(
        materialize(transitions),
        "product_id",
        UPDATED_AT,
        slices,
        out_until=next_transition,
    )
    return periods.filter(is_stockout).select(
        "product_id", F.col(UPDATED_AT).alias("out_from"), "out_until"
    )


def stockout_demand(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Count the `views`, `carts`, `purchases` and distinct `shoppers` during each of the `stockout_periods`."""
    periods = materialize(stockout_periods(inventory))
    actions = {"views": is_view(), "carts": is_cart(), "purchases": is_purchase()}
    demand_events = events.filter(
        has("product_id", "timestamp") & (is_view() | is_cart() | is_purchase())
    )
    demand_events = demand_events.select("product_id", "timestamp", "user_id", "action")
    candidate_events = skew_join(
        demand_events,
        periods.select("product_id").distinct(),
        "product_id",
        "left_semi",
    )
    timeline = periods.withColumnRenamed("out_from", "timestamp")
    demand = (
        as_of_join(
            candidate_events,
            timeline,
            "product_id",
            "timestamp",
            time_slices(demand_events, "product_id"),
        )
        .filter(
            has("as_of")
            & (
                ~has("as_of.out_until")
                | (F.col("timestamp") < F.col("as_of.out_until"))
            )
        )
        .groupBy("product_id", F.col("as_of.timestamp").alias("out_from"))
        .agg(
            *(
                sum_if(is_action, F.col(COPIES)).alias(name)
                for name, is_action in actions.items()
            ),
            F.count_distinct("user_id").alias("shoppers"),
        )
    )
    return periods.join(demand, ["product_id", "out_from"], "left").fillna(
        0, [*actions, "shoppers"]
    )
