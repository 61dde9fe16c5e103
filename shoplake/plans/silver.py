"""Full rebuild of the silver layer: typed, cleaned and clustered copies of the bronze tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from shoplake.operators.cleaning import EVENT_CLEANING, PRODUCT_CLEANING, CleaningSpec
from shoplake.operators.layout import zorder_cluster
from shoplake.operators.versions import current_rows
from shoplake.session import run_concurrently
from shoplake.sources.lake import (
    Lake,
    StagedWrite,
    optional_table_scan,
    publish_together,
    stage_overwrite,
)
from shoplake.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverRule:
    """Build configuration for a silver table. If set, `latest_by` deduplicates to the latest version per key."""

    cleaning: CleaningSpec = field(default_factory=CleaningSpec)
    cluster_by: tuple[str, ...] = ()
    latest_by: tuple[str, ...] = ()


SILVER_RULES = {
    "clickstream": SilverRule(EVENT_CLEANING, cluster_by=("user_id", "product_id")),
    "products": SilverRule(PRODUCT_CLEANING, cluster_by=("category_id",)),
    "shop_orders": SilverRule(),
    "shop_users": SilverRule(),
    "categories": SilverRule(),
    "order_items": SilverRule(),
}


class RebuildStatus(StrEnum):
    REBUILT = "rebuilt"
    UNCLUSTERED = "rebuilt, but clustering failed"
    SKIPPED = "skipped, as bronze is missing"


class TableRebuildResult(NamedTuple):
    """The result of rebuilding one table. `nulled_values` counts the values that failed to cast."""

    table_name: str
    status: RebuildStatus
    bronze_rows: int = 0
    silver_rows: int = 0
    nulled_values: int = 0

    @property
    def dropped_rows(self) -> int:
        return self.bronze_rows - self.silver_rows


def build_silver(
    lake: Lake, rules: Mapping[str, SilverRule] = SILVER_RULES
) -> list[TableRebuildResult]:
    """Overwrite each silver table in `rules` with a cleaned copy of its full bronze table.

    All tables are published atomically, so an interrupted job never leaves silver partially updated.
    """
    staged_results = run_concurrently(
        lake.spark, lambda name: _stage_table(lake, name, rules[name]), rules
    )
    publish_together([staged for _, staged in staged_results if staged is not None])
    for result, _ in staged_results:
        level = (
            logging.INFO if result.status is RebuildStatus.REBUILT else logging.WARNING
        )
        log.log(
            level,
            "silver %s: %s, %d rows",
            result.table_name,
            result.status,
            result.silver_rows,
        )
    return [result for result, _ in staged_results]


def _stage_table(
    lake: Lake, name: str, rule: SilverRule
) -> tuple[TableRebuildResult, StagedWrite | None]:
    bronze_df = optional_table_scan(lake.bronze(name))
    if bronze_df is None:
        return TableRebuildResult(name, RebuildStatus.SKIPPED), None
    cleaned_df = rule.cleaning.apply(
        current_rows(bronze_df, rule.latest_by) if rule.latest_by else bronze_df
    )
    audit = rule.cleaning.audit(bronze_df).first()
    status, staged = _stage_clustered(
        cleaned_df, lake.silver(name), rule.cluster_by, audit.input_rows
    )
    return (
        TableRebuildResult(
            name, status, audit.input_rows, staged.count(), audit.nulled_values
        ),
        staged,
    )


def _stage_clustered(
    df: DataFrame, table: Table, columns: tuple[str, ...], row_count: int
) -> tuple[RebuildStatus, StagedWrite]:
    """Z-order while staging so rows are written once. Clustering is best-effort and falls back to a plain write."""
    if not columns:
        return RebuildStatus.REBUILT, stage_overwrite(df, table)
    try:
        return RebuildStatus.REBUILT, stage_overwrite(
            zorder_cluster(df, columns, row_count=row_count), table
        )
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "Clustering %s by %s failed: %s", table.path, ", ".join(columns), error
        )
        return RebuildStatus.UNCLUSTERED, stage_overwrite(df, table)
