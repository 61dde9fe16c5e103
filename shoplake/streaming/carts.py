"""Attribute purchases to preceding cart additions, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplake.functions.events import is_cart, is_purchase
from shoplake.functions.nulls import has
from shoplake.functions.times import Grain, period_number, seconds_between
from shoplake.operators.skew import skew_join
from shoplake.operators.unions import union_all
from shoplake.sources.lake import append_batch
from shoplake.sources.merge import append_unseen, read_affected_partitions
from shoplake.sources.table import Batch, Table
from shoplake.streaming.runner import for_each_batch

# Attribution window: the maximum time from a cart addition to a matching purchase.
MAX_WAIT = timedelta(hours=1)

_JOIN_KEYS = ["user_id", "product_id"]
_EVENT_COLUMNS = [*_JOIN_KEYS, "timestamp", "action"]


def match_carts_to_purchases(
    events: DataFrame,
    state_table: Table,
    matches_table: Table,
    max_wait: timedelta = MAX_WAIT,
    grain: Grain = F.to_date,
) -> DataStreamWriter:
    """Append each cart-purchase pair with the same user and product within `max_wait` to `matches_table` exactly once.

    `state_table` stores the distinct cart and purchase events. Each batch is joined only against the stored events
    for its users and dates.
    """
    if max_wait > timedelta(days=1):
        raise ValueError("Carts and purchases can be matched over at most a day")
    ts = F.col("timestamp")
    partition = grain("timestamp")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        lookup_times = batch_df.select(
            F.explode(F.array(ts - max_wait, ts, ts + max_wait)).alias("timestamp")
        )
        state_df = read_affected_partitions(state_table, lookup_times, partition)
        if state_df.columns:
            state_df = skew_join(
                state_df,
                batch_df.select(*_JOIN_KEYS).distinct(),
                _JOIN_KEYS,
                "left_semi",
            )
        # Write matches first. If the job fails between the writes, the batch is replayed against the same state.
        append_batch(
            _find_new_matches(batch_df, state_df, max_wait), matches_table, batch
        )
        append_unseen(batch_df, state_table, partition)

    checkout_events = events.filter(has(*_EVENT_COLUMNS) & (is_cart() | is_purchase()))
    return for_each_batch(
        checkout_events.select(*_EVENT_COLUMNS), state_table, process_batch
    )


def _find_new_matches(
    batch_df: DataFrame, state_df: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Return the cart-purchase matches in which at least one event is not already in `state_df`.

    The range join uses time buckets of length `max_wait`, so a cart joins only purchases in the same or next bucket.
    """
    period = F.col("period")
    cart_at = F.col("cart.timestamp")
    purchase_at = F.col("purchase.timestamp")
    all_events = union_all([batch_df, state_df.withColumn("is_old", F.lit(True))])
    all_events = all_events.withColumn(
        "period", period_number(F.col("timestamp"), max_wait)
    )
    distinct_events = all_events.groupBy(*_EVENT_COLUMNS, "period").agg(
        (F.count("is_old") == 0).alias("is_new")
    )
    event_struct = F.struct("timestamp", "is_new")
    carts = distinct_events.filter(is_cart()).select(
        *_JOIN_KEYS,
        F.explode(F.array(period, period + 1)).alias("period"),
        event_struct.alias("cart"),
    )
    purchases = distinct_events.filter(is_purchase()).select(
        *_JOIN_KEYS, "period", event_struct.alias("purchase")
    )
    return (
        skew_join(carts, purchases, [*_JOIN_KEYS, "period"], profile=all_events)
        .filter(
            purchase_at.between(cart_at, cart_at + max_wait)
            & (F.col("cart.is_new") | F.col("purchase.is_new"))
        )
        .select(
            *_JOIN_KEYS,
            cart_at.alias("cart_at"),
            purchase_at.alias("purchase_at"),
            F.floor(seconds_between(cart_at, purchase_at))
            .cast("bigint")
            .alias("wait_seconds"),
        )
    )
