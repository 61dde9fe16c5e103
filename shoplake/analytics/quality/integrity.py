"""Cross-table checks: referential integrity, order total reconciliation and promotion validity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.sales.lines import line_amount
from shoplake.functions.measures import label_by_rules, coalesce_zero, sum_if
from shoplake.functions.nulls import has
from shoplake.operators.skew import skew_join
from shoplake.operators.unions import union_all
from shoplake.operators.versions import current_discounts, current_lines, current_orders
from shoplake.schemas import AMOUNT_TOTAL, LINE_TOTAL, TABLE_KEYS
from shoplake.session import create_local_dataframe

# Foreign key columns by child table.
FOREIGN_KEYS = {
    "clickstream": ("user_id", "product_id", "channel_id"),
    "products": ("category_id",),
    "shop_orders": ("user_id",),
    "order_items": ("order_id", "product_id"),
    "order_promotions": ("order_id", "promotion_id"),
    "inventory": ("product_id", "warehouse_id"),
}

# A foreign key references the table whose single-column primary key has the same name.
PARENT_TABLES = {keys[0]: table for table, keys in TABLE_KEYS.items() if len(keys) == 1}


def orphan_references(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Count null and orphaned foreign keys per `link` (`table.column`). An orphan matches no version of any parent row.

    Each child table is scanned once for all its foreign keys, and ids are aggregated before the parent lookup.
    """
    child_keys = union_all(
        tables[child]
        .unpivot([], list(columns), "kind", "id")
        .withColumn("child", F.lit(child))
        for child, columns in foreign_keys.items()
    )
    relationships = [
        (child, column) for child, columns in foreign_keys.items() for column in columns
    ]
    parent_keys = union_all(
        tables[PARENT_TABLES[column]].select(
            F.lit(column).alias("kind"), F.col(column).alias("id")
        )
        for column in sorted({column for _, column in relationships})
    )
    key_counts = (
        child_keys.groupBy("child", "kind", "id")
        .count()
        .join(
            parent_keys.distinct().withColumn("is_known", F.lit(True)),
            ["kind", "id"],
            "left",
        )
    )
    # Placeholder rows with a null count keep the foreign keys of empty tables in the result.
    placeholders = create_local_dataframe(
        child_keys.sparkSession, relationships, "child string, kind string"
    )
    is_orphan = has("id") & ~has("is_known")
    return (
        union_all([key_counts, placeholders])
        .groupBy(F.concat_ws(".", "child", "kind").alias("link"))
        .agg(
            coalesce_zero(F.sum("count")).alias("child_rows"),
            sum_if(~has("id"), F.col("count")).alias("null_rows"),
            sum_if(is_orphan, F.col("count")).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def order_total_reconciliation(
    orders: DataFrame, order_items: DataFrame, order_promotions: DataFrame
) -> DataFrame:
    """Reconcile order totals against line amounts minus discounts.

    Return the orders with a mismatch or a missing header, lines or total, each labeled with a `finding`.
    """
    lines = current_lines(order_items, "order_id", "quantity", "unit_price").filter(
        has("order_id")
    )
    combined = union_all(
        [
            current_orders(orders, "total_amount").withColumn("is_order", F.lit(True)),
            lines.select("order_id", "order_item_id", line_amount().alias("amount")),
            current_discounts(order_promotions),
        ]
    )
    order_totals = combined.groupBy("order_id").agg(
        (F.count("is_order") > 0).alias("has_order"),
        (F.count("order_item_id") > 0).alias("has_lines"),
        F.max("total_amount").alias("total_amount"),
        coalesce_zero(F.sum("amount"), LINE_TOTAL).alias("line_amount"),
        coalesce_zero(F.sum("discount_amount"), AMOUNT_TOTAL).alias("discount"),
    )
    difference = (
        F.col("total_amount") - F.col("line_amount") + F.col("discount")
    ).cast(LINE_TOTAL)
    audit_rules = {
        "no_order": ~F.col("has_order"),
        "no_lines": ~F.col("has_lines"),
        "no_total": ~has("total_amount"),
        "mismatch": difference != 0,
    }
    return (
        order_totals.filter(F.col("has_order") | F.col("has_lines"))
        .select(
            "order_id",
            label_by_rules(audit_rules).alias("finding"),
            "total_amount",
            "line_amount",
            "discount",
            difference.alias("difference"),
        )
        .filter(has("finding"))
    )


def promotion_misuse_audit(
    order_promotions: DataFrame, orders: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Count redemptions not covered by a validity period and sum their discounts, per promotion and `finding`."""
    order_day = F.to_date("order_date")
    audit_rules = {
        "unknown_promotion": ~has("is_known"),
        "no_order_date": ~has("order_date"),
        "before_start": order_day < F.col("start_date"),
        "after_end": order_day > F.col("end_date"),
    }
    validity_periods = promotions.select(
        "promotion_id", "start_date", "end_date", F.lit(True).alias("is_known")
    )
    redemptions = current_discounts(order_promotions)
    redemptions = skew_join(
        redemptions,
        current_orders(orders, "order_date"),
        "order_id",
        "left",
        profile=order_promotions,
    )
    return (
        skew_join(
            redemptions,
            validity_periods,
            "promotion_id",
            "left",
            profile=order_promotions,
        )
        .withColumn("finding", label_by_rules(audit_rules))
        .filter(has("finding"))
        .groupBy("promotion_id", "finding")
        .agg(
            F.count("*").alias("uses"),
            coalesce_zero(F.sum("discount_amount"), AMOUNT_TOTAL).alias("discount"),
        )
    )
