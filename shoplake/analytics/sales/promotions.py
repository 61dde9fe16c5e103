"""Promotion effectiveness: order profit and sales lift per promotion."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.sales.lines import daily_category_units, line_amount
from shoplake.functions.measures import coalesce_zero, percentage, safe_divide, sum_if
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import (
    current_discounts,
    current_lines,
    current_products,
)
from shoplake.schemas import LINE_TOTAL


def promotion_periods(promotions: DataFrame, open_end: date) -> DataFrame:
    """Return promotions with a positive duration in `days`, defaulting a null `end_date` to `open_end`."""
    return (
        promotions.withColumn("end_date", F.coalesce("end_date", F.lit(open_end)))
        .withColumn("days", F.datediff("end_date", "start_date") + 1)
        .filter(F.col("days") > 0)
        .select("promotion_id", "category_id", "start_date", "end_date", "days")
    )


def promotion_order_profit(
    orders: DataFrame,
    order_items: DataFrame,
    order_promotions: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
) -> DataFrame:
    """Compute order totals and mean profit per promotion. Orders without a promotion are grouped under null.

    An order with multiple promotions is counted in full under each, including all its discounts.
    """
    lines = current_lines(
        order_items, "order_id", "product_id", "quantity", "unit_price"
    )
    order_totals = (
        skew_join(
            lines,
            current_products(products, "cost_price"),
            "product_id",
            "left",
            profile=order_items,
        )
        .groupBy("order_id")
        .agg(
            F.sum(line_amount()).alias("revenue"),
            F.sum(F.col("quantity") * F.col("cost_price")).alias("cost"),
        )
    )
    discounts = (
        current_discounts(order_promotions)
        .groupBy("order_id")
        .agg(F.sum("discount_amount").alias("discount"))
    )
    redemptions = order_promotions.select("order_id", "promotion_id").distinct()
    amount_columns = ("revenue", "cost", "discount")
    promotion_totals = (
        orders.select("order_id")
        .distinct()
        .join(order_totals, "order_id", "left")
        .join(discounts, "order_id", "left")
        .join(redemptions, "order_id", "left")
        .groupBy("promotion_id")
        .agg(
            F.count("*").alias("order_count"),
            *(
                coalesce_zero(F.sum(name), LINE_TOTAL).alias(name)
                for name in amount_columns
            )
        )
    )
    profit = F.col("revenue") - F.col("cost") - F.col("discount")
    return promotion_totals.join(promotions, "promotion_id", "left").select(
        "promotion_id",
        "promo_code",
        "order_count",
        *amount_columns,
        safe_divide(profit, F.col("order_count")).alias("avg_profit")
    )


def promotion_sales_lift(
    promotions: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    open_end: date,
) -> DataFrame:
    """Compare category units sold during each promotion with the preceding period of equal length.

    A promotion without a category applies to all categories. Promotions are joined to daily totals, not order lines.
    """
    all_categories = F.lit(None).cast("bigint")
    scopes = F.array_distinct(F.array("category_id", all_categories))
    daily_sales = daily_category_units(orders, order_items, products).select(
        F.explode(scopes).alias("scope"), "sale_date", "units"
    )
    in_comparison_period = F.col("sale_date").between(
        F.date_sub("start_date", "days"), F.col("end_date")
    )
    has_started = F.col("sale_date") >= F.col("start_date")
    units_during = F.col("units_during")
    units_before = F.col("units_before")
    return (
        promotion_periods(promotions, open_end)
        .join(
            daily_sales,
            F.col("category_id").eqNullSafe(F.col("scope")) & in_comparison_period,
            "left",
        )
        .groupBy("promotion_id", "days")
        .agg(
            sum_if(has_started, F.col("units")).alias("units_during"),
            sum_if(~has_started, F.col("units")).alias("units_before"),
        )
        .withColumn("lift_pct", percentage(units_during - units_before, units_before))
    )
