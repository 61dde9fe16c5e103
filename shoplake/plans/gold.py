"""Jobs that build business reports from silver and publish them as gold tables."""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.reports.conversion import (
    conversion_by_category,
    conversion_table,
    top_converting_categories,
)
from shoplake.analytics.reports.margins import (
    inventory_health,
    promotion_impact,
    slowest_products,
)
from shoplake.analytics.reports.segments import purchase_segments, rfm_segments
from shoplake.analytics.reports.touches import touch_attribution
from shoplake.operators.ranking import preview
from shoplake.operators.unions import union_all
from shoplake.schemas import EVENTS_TABLE
from shoplake.session import run_concurrently, run_until_failure
from shoplake.sources.lake import (
    Lake,
    optional_table_scan,
    publish_gold,
    stage_overwrite,
    table_scan,
)

log = logging.getLogger(__name__)

# Callback that receives a report's name and a few preview rows to display.
Presenter = Callable[[str, DataFrame], None]

# Reports previewed by their top-ranked rows. All others show five arbitrary rows.
_HIGHLIGHTS = {"conversion": top_converting_categories, "inventory": slowest_products}


def print_rows(name: str, rows: DataFrame) -> None:
    """Print a report to the console."""
    print(name)
    rows.show(truncate=False)


def log_rows(name: str, rows: DataFrame) -> None:
    """Write a report to the job log."""
    log.info("%s: %s", name, [row.asDict() for row in rows.collect()])


def run_reports(lake: Lake, present: Presenter = log_rows) -> dict[str, DataFrame]:
    """Compute the five daily reports from silver, publish each in full, and pass a preview to `present`.

    Reports are computed concurrently and published in order. If one fails, the subsequent ones are
    cancelled and the error is raised. Returns the published reports keyed by name.
    """
    events = table_scan(lake.silver(EVENTS_TABLE))
    products = table_scan(lake.silver("products"))
    builders = {
        "conversion": lambda: conversion_by_category(events, products),
        "segments": lambda: purchase_segments(events),
        "promotion": lambda: promotion_impact(products),
        "inventory": lambda: inventory_health(products),
        "attribution": lambda: touch_attribution(events),
    }
    staged_writes = run_until_failure(
        lake.spark,
        lambda name: stage_overwrite(builders[name](), lake.gold(name)),
        builders,
    )
    published = {}
    for name, staged in zip(builders, staged_writes, strict=True):
        staged.publish()
        published[name] = table_scan(staged.table)
        present(name, published[name].transform(_HIGHLIGHTS.get(name, preview)))
    return published


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five reports into the long format used by dashboards: `report`, `id`, `label` and `amount`."""
    null_col = F.lit(None)
    column_mappings = {
        "conversion": (F.col("category_id"), null_col, F.col("cvr_pct")),
        "segments": (F.col("user_id"), F.col("segment"), F.col("monetary")),
        "promotion": (null_col, F.col("is_promo"), F.col("avg_profit")),
        "inventory": (F.col("product_id"), F.col("status"), F.col("dsi")),
        "attribution": (
            F.col("user_id"),
            F.concat_ws(">", "first_touch", "last_touch"),
            null_col,
        ),
    }
    return union_all(
        reports[name].select(
            F.lit(name).alias("report"),
            key.cast("bigint").alias("id"),
            label.cast("string").alias("label"),
            amount.cast("double").alias("amount"),
        )
        for name, (key, label, amount) in column_mappings.items()
    )


def publish_gold_tables(lake: Lake, as_of: date | None = None) -> dict[str, DataFrame]:
    """Overwrite the gold tables `conversion_rate` and, if the silver orders table exists, `rfm_segmentation`."""
    events = table_scan(lake.silver(EVENTS_TABLE))
    products = table_scan(lake.silver("products"))
    tables = {"conversion_rate": conversion_table(events, products)}
    orders = optional_table_scan(lake.silver("shop_orders"))
    if orders is None:
        log.warning("gold rfm_segmentation: skipped, as silver has no orders")
    else:
        tables["rfm_segmentation"] = rfm_segments(orders, as_of)
    return dict(
        run_concurrently(
            lake.spark,
            lambda name: (name, publish_gold(tables[name], lake, name)),
            tables,
        )
    )
