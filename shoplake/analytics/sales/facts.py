"""The sales fact table: one row per order line, with cost and profit as of the order time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.sales.lines import line_amount
from shoplake.analytics.sales.prices import get_product_versions
from shoplake.functions.measures import coalesce_zero, sum_columns
from shoplake.functions.nulls import has
from shoplake.operators.ordered import (
    RunningAggregate,
    as_of_join,
    hot_key_slices,
    time_slices,
    with_running_aggregates,
)
from shoplake.operators.skew import skew_join
from shoplake.operators.unions import union_all
from shoplake.operators.versions import current_discounts, current_lines, current_orders
from shoplake.schemas import LINE_TOTAL, UPDATED_AT
from shoplake.sources.scratch import materialize

# For hot order keys, running totals are computed in slices of 2**SLICE_BITS consecutive line ids.
SLICE_BITS = 16


def sales_fact(
    order_items: DataFrame,
    orders: DataFrame,
    order_promotions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Build one row per current line with a matching order, including its `gross` amount, `discount` and `profit`.

    Category and cost come from the product version as of the order time. Order discounts are prorated by line gross
    amount, or split evenly if none is positive. Rounding is applied to running totals, so allocations sum exactly.
    """
    lines = current_lines(
        order_items, "order_id", "product_id", "quantity", "unit_price"
    )
    lines = skew_join(
        lines,
        current_orders(orders, "user_id", "order_date"),
        "order_id",
        profile=order_items,
    )
    lines = materialize(
        lines.withColumn("gross", coalesce_zero(line_amount(), LINE_TOTAL))
    )
    join_keys = ["product_id", "order_date"]
    facts = skew_join(
        _allocate_discounts(lines, order_promotions),
        _lookup_product_as_of(lines, products),
        join_keys,
        "left",
        profile=lines,
    )
    profit = (
        F.col("gross") - F.col("discount") - F.col("quantity") * F.col("cost_price")
    )
    key_columns = (
        "order_item_id",
        "order_id",
        "user_id",
        "order_date",
        "product_id",
        "category_id",
    )
    return facts.select(
        *key_columns,
        "quantity",
        "cost_price",
        "gross",
        "discount",
        profit.cast(LINE_TOTAL).alias("profit")
    )


def _lookup_product_as_of(lines: DataFrame, products: DataFrame) -> DataFrame:
    lookup_keys = lines.filter(has("product_id", "order_date")).select(
        "product_id", "order_date"
    )
    versions = get_product_versions(
        products, "category_id", "cost_price"
    ).withColumnRenamed(UPDATED_AT, "order_date")
    skew_profile = union_all(
        [lookup_keys, products.withColumnRenamed(UPDATED_AT, "order_date")]
    )
    slices = time_slices(skew_profile, "product_id", "order_date")
    matched = as_of_join(lookup_keys, versions, "product_id", "order_date", slices)
    return matched.select(
        "product_id", "order_date", "as_of.category_id", "as_of.cost_price"
    )


def _allocate_discounts(lines: DataFrame, order_promotions: DataFrame) -> DataFrame:
    nonnegative_gross = F.greatest("gross", F.lit(0))
    order_discounts = (
        current_discounts(order_promotions)
        .groupBy("order_id")
        .agg(*sum_columns("discount_amount"))
    )
    order_totals = lines.groupBy("order_id").agg(
        F.sum(nonnegative_gross).alias("worth"), F.count("*").alias("lines")
    )
    enriched_lines = skew_join(
        lines, order_totals.join(order_discounts, "order_id"), "order_id", "left"
    )

    has_positive_gross = F.col("worth") > 0
    weight = _to_cents(F.when(has_positive_gross, nonnegative_gross).otherwise(1))
    total_weight = _to_cents(
        F.when(has_positive_gross, F.col("worth")).otherwise(F.col("lines"))
    )
    slices = hot_key_slices(
        lines, "order_id", F.shiftright("order_item_id", SLICE_BITS)
    )
    running_totals = with_running_aggregates(
        enriched_lines,
        "order_id",
        "order_item_id",
        slices,
        so_far=RunningAggregate(F.sum, weight),
    )

    def prorate_cents(cumulative_weight: Column) -> Column:
        discount_cents = _to_cents(F.col("discount_amount"))
        return F.call_function(
            "div",
            2 * discount_cents * cumulative_weight
            + F.when(discount_cents < 0, -total_weight).otherwise(total_weight),
            2 * total_weight,
        )

    allocated_cents = prorate_cents(F.col("so_far")) - prorate_cents(
        F.col("so_far") - weight
    )
    return running_totals.withColumn(
        "discount",
        coalesce_zero(allocated_cents.cast("decimal(20,0)") / 100, LINE_TOTAL),
    )


def _to_cents(amount: Column) -> Column:
    return (amount.cast(LINE_TOTAL) * 100).cast("decimal(32,0)")
