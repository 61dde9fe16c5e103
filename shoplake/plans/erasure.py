"""Erasure of dormant customers from bronze and silver. Their orders are retained with a null `user_id`."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.functions.times import timestamp_ntz_literal
from shoplake.operators.skew import skew_join
from shoplake.operators.unions import union_all
from shoplake.schemas import EVENTS_TABLE
from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake, replace_and_scan, table_scan
from shoplake.sources.scratch import Workspace
from shoplake.sources.upkeep import expire

PERSONAL_TABLES = (EVENTS_TABLE, "shop_orders", "shop_users")


class TableErasureResult(NamedTuple):
    """Erasure counts for one table. `anonymous_rows` (null user ID) and distinct `users` are post-erasure."""

    layer: str
    table_name: str
    rows_before: int
    rows_after: int
    anonymous_rows: int
    users: int


class ErasureResult(NamedTuple):
    """Per-table results and superseded files from earlier runs. Erasure is incomplete until those are deleted."""

    tables: list[TableErasureResult]
    left_to_delete: list[str]


def dormant_users(
    users: DataFrame, orders: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Return the `user_id` of accounts with no signup, order or event on or after `cutoff` in any record version."""
    recent_activity = (
        users.filter(F.col("signup_date") >= cutoff),
        orders.filter(F.col("order_date") >= timestamp_ntz_literal(cutoff)),
        events.filter(F.col("timestamp") >= timestamp_ntz_literal(cutoff)),
    )
    active_ids = union_all(df.select("user_id") for df in recent_activity).distinct()
    return (
        users.filter(has("user_id"))
        .select("user_id")
        .distinct()
        .join(active_ids, "user_id", "left_anti")
    )


def erase_dormant_accounts(lake: Lake, cutoff: date) -> ErasureResult:
    """Delete the accounts and events of `dormant_users`, including guest events from their sessions.

    Dormant users are identified from the bronze users table, so it is rewritten last to make retries safe.
    """
    events, orders, users = (table_scan(lake.bronze(name)) for name in PERSONAL_TABLES)
    targets = [
        (layer, name) for name in PERSONAL_TABLES for layer in ("silver", "bronze")
    ]
    *other_targets, users_target = [
        target for target in targets if lake.table(*target).current().exists
    ]
    with Workspace(lake.spark) as workspace:
        dormant_ids = workspace.save(dormant_users(users, orders, events, cutoff))
        results = run_concurrently(
            lake.spark,
            lambda target: _erase_from_table(lake, *target, dormant_ids),
            other_targets,
        )
        results.append(_erase_from_table(lake, *users_target, dormant_ids))
    return ErasureResult(
        results, [path for target in targets for path in expire(lake.table(*target))]
    )


def _erase_from_table(
    lake: Lake, layer: str, table_name: str, dormant_ids: DataFrame
) -> TableErasureResult:
    before_df = after_df = table_scan(lake.table(layer, table_name))
    if not dormant_ids.isEmpty():
        after_df = replace_and_scan(
            _exclude_dormant_users(before_df, table_name, dormant_ids).select(
                *before_df.columns
            ),
            lake.table(layer, table_name),
        )
    after_counts = after_df.agg(
        F.count("*"), F.count_if(~has("user_id")), F.count_distinct("user_id")
    ).first()
    return TableErasureResult(layer, table_name, before_df.count(), *after_counts)


def _exclude_dormant_users(
    df: DataFrame, table_name: str, dormant_ids: DataFrame
) -> DataFrame:
    flagged = skew_join(
        df, dormant_ids.withColumn("_dormant", F.lit(True)), "user_id", "left"
    )
    if table_name == "shop_orders":
        return flagged.withColumn("user_id", F.when(~has("_dormant"), F.col("user_id")))
    retained = flagged.filter(~has("_dormant"))
    if table_name != EVENTS_TABLE:
        return retained
    dormant_sessions = (
        flagged.filter(has("_dormant", "session_id")).select("session_id").distinct()
    )
    guest_events = skew_join(
        df.filter(~has("user_id")), dormant_sessions, "session_id", "left_anti"
    )
    return union_all([retained.filter(has("user_id")), guest_events])
