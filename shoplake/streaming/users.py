"""Per-user streaming state: first- and last-touch attribution, and VIP alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplake.analytics.reports.segments import VIP_PURCHASES
from shoplake.functions.events import is_purchase
from shoplake.functions.measures import sum_columns
from shoplake.functions.nulls import has
from shoplake.operators.ranking import top_k_per_group
from shoplake.schemas import ARRIVED_AT
from shoplake.sources.lake import append_batch, optional_table_scan
from shoplake.sources.table import Batch, Table
from shoplake.sources.upkeep import accumulate
from shoplake.streaming.runner import accumulate_stream, for_each_batch


def track_touches(events: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain each user's first and last channel and touch count in `table`. Read it with `user_touches`.

    Touches are ordered by event time, so an earlier event that arrives late replaces the first touch.
    """
    touches = events.filter(has("user_id", "channel_id")).select(
        "user_id",
        F.col("channel_id").alias("first_touch"),
        F.col("timestamp").alias("first_at"),
        F.col("channel_id").alias("last_touch"),
        F.col("timestamp").alias("last_at"),
        F.lit(1).cast("bigint").alias("touches"),
    )
    return accumulate_stream(touches, table, user_touches)


def emit_vip_alerts(
    events: DataFrame, buyers: Table, alerts: Table, threshold: int = VIP_PURCHASES
) -> DataStreamWriter:
    """Append exactly one row to `alerts` when a user's purchase count in known sessions first exceeds `threshold`.

    `buyers` stores each user's running purchase count and first arrival time. Batches must be in `arrived_at` order.
    """
    purchases = events.filter(has("user_id", "session_id") & is_purchase()).select(
        "user_id", ARRIVED_AT, F.lit(1).cast("bigint").alias("purchases")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Write alerts first. If the job fails between the writes, the batch is replayed against the same prior totals.
        append_batch(
            _find_new_vips(batch_df, optional_table_scan(buyers), threshold),
            alerts,
            batch,
        )
        accumulate(batch_df, buyers, _aggregate_purchases, batch)

    return for_each_batch(purchases, buyers, process_batch)


def user_touches(touches: DataFrame) -> DataFrame:
    """Return each user's first touch, last touch and touch count, from the output of `track_touches`."""
    first = F.min(F.struct("first_at", "first_touch"))
    last = F.max(F.struct("last_at", "last_touch"))
    return touches.groupBy("user_id").agg(
        *(first[name].alias(name) for name in ("first_touch", "first_at")),
        *(last[name].alias(name) for name in ("last_touch", "last_at")),
        *sum_columns("touches"),
    )


def _aggregate_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("user_id").agg(
        F.min(ARRIVED_AT).alias(ARRIVED_AT), *sum_columns("purchases")
    )


def _find_new_vips(
    purchases: DataFrame, prior_totals: DataFrame | None, threshold: int
) -> DataFrame:
    """Return the users whose purchase count first exceeds `threshold` when `purchases` are added to `prior_totals`."""
    counts = (
        purchases.groupBy("user_id", ARRIVED_AT)
        .agg(*sum_columns("purchases"))
        .withColumn("is_new", F.lit(True))
    )
    if prior_totals is not None:
        affected_totals = prior_totals.join(
            purchases.select("user_id").distinct(), "user_id", "left_semi"
        )
        counts = counts.unionByName(
            _aggregate_purchases(affected_totals).withColumn("is_new", F.lit(False))
        )
    order_by = ["is_new", ARRIVED_AT]
    window = Window.partitionBy("user_id").orderBy(*order_by)
    running_total = F.col("frequency")
    # Each row adds at least one purchase, so the threshold can only be crossed in a user's first `threshold + 1` rows.
    return (
        top_k_per_group(counts, "user_id", threshold + 1, order_by)
        .withColumns(
            {
                "frequency": F.sum("purchases").over(window),
                "first_arrival": F.min(ARRIVED_AT).over(window),
            }
        )
        .filter(
            F.col("is_new")
            & (running_total > threshold)
            & (running_total - F.col("purchases") <= threshold)
        )
        .select(
            "user_id", "first_arrival", F.col(ARRIVED_AT).alias("vip_at"), "frequency"
        )
    )
