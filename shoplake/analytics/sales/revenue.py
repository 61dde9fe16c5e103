"""Revenue and gross profit by day, category and product. Negative quantities are included as corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.analytics.sales.lines import get_order_lines_with_category, line_amount
from shoplake.functions.measures import label_by_rules, percentage
from shoplake.functions.nulls import has
from shoplake.operators.ranking import top_k_per_group, with_cumulative_sums
from shoplake.operators.versions import current_lines, current_products
from shoplake.schemas import LINE_TOTAL

# A product qualifies for a class if higher-ranked products account for less than this percentage of total revenue.
ABC_LIMITS = {"A": 80, "B": 95}


def daily_category_revenue(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute orders, units, revenue and rolling 7-day revenue for every day from a category's first to last sale."""
    daily_sales = (
        get_order_lines_with_category(orders, order_items, products, "unit_price")
        .filter(has("quantity", "unit_price"))
        .groupBy("category_id", F.col("sale_date").alias("day"))
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).cast(LINE_TOTAL).alias("revenue"),
        )
    )
    # Fill date gaps by exploding each sale date through the day before the next one.
    category_window = Window.partitionBy("category_id")
    gap_end = F.coalesce(
        F.date_sub(F.lead("day").over(category_window.orderBy("day")), 1), F.col("day")
    )
    has_sales = F.col("sale_date") == F.col("day")
    gap_filled = (
        daily_sales.withColumn("until", gap_end)
        .withColumn("sale_date", F.explode(F.sequence("day", "until")))
        .select(
            "category_id",
            "sale_date",
            *(
                F.when(has_sales, F.col(name)).otherwise(0).alias(name)
                for name in ("order_count", "units", "revenue")
            ),
        )
    )
    rolling_window = category_window.orderBy("sale_date").rowsBetween(
        -6, Window.currentRow
    )
    return gap_filled.withColumn(
        "revenue_7d", F.sum("revenue").over(rolling_window).cast(LINE_TOTAL)
    )


def product_sales(order_items: DataFrame) -> DataFrame:
    """Sum `units` and `revenue` per `product_id`, using only lines with a non-null quantity and price."""
    columns = ("product_id", "quantity", "unit_price")
    return (
        current_lines(order_items, *columns)
        .filter(has(*columns))
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).cast(LINE_TOTAL).alias("revenue"),
        )
    )


def top_products_per_category(
    order_items: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` products per category by gross profit, using each product's current cost."""
    catalog = current_products(
        products, "product_name", "category_id", "cost_price"
    ).filter(has("cost_price"))
    profit = F.col("revenue") - F.col("units") * F.col("cost_price")
    product_profits = (
        product_sales(order_items)
        .join(catalog, "product_id")
        .withColumn("profit", profit.cast(LINE_TOTAL))
    )
    return top_k_per_group(
        product_profits, "category_id", k, [F.desc("profit"), "product_id"]
    ).select(
        "category_id",
        "place",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "profit",
    )


def product_abc_classes(order_items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = F.col("revenue")
    product_revenue = (
        product_sales(order_items).filter(revenue > 0).select("product_id", "revenue")
    )
    ranked, totals = with_cumulative_sums(
        product_revenue, [revenue.desc(), "product_id"], place=F.lit(1), reached=revenue
    )
    total_revenue = F.lit(totals["reached"])
    preceding_revenue = F.col("reached").cast(LINE_TOTAL) - revenue
    class_rules = {
        name: preceding_revenue * 100 < total_revenue * limit
        for name, limit in ABC_LIMITS.items()
    }
    return ranked.select(
        "product_id",
        "place",
        "revenue",
        percentage(F.col("reached"), total_revenue).alias("cumulative_pct"),
        label_by_rules(class_rules, "C").alias("abc_class"),
    )
