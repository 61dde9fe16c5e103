"""Recency, frequency and monetary value (RFM) analysis. Each order is counted once, regardless of status."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.reports.segments import customer_segment, order_totals
from shoplake.functions.measures import coalesce_zero, sum_if
from shoplake.functions.nulls import has
from shoplake.functions.times import days_since, timestamp_ntz_literal
from shoplake.operators.ranking import with_cumulative_sums
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_orders
from shoplake.schemas import AMOUNT_TOTAL
from shoplake.sources.scratch import materialize

NO_SEGMENT = "None"


def filter_customer_orders(orders: DataFrame) -> DataFrame:
    """Return the current orders with a non-null `user_id` and `order_date`."""
    return current_orders(orders, "user_id", "order_date", "total_amount").filter(
        has("user_id", "order_date")
    )


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute `recency` (days before `as_of`), `frequency` and `monetary` (0 if null) per customer."""
    return order_totals(filter_customer_orders(orders)).select(
        "user_id",
        days_since(F.col("last_order_at"), as_of).alias("recency"),
        "frequency",
        coalesce_zero("monetary", AMOUNT_TOTAL).alias("monetary"),
    )


def rfm_quintile_scores(
    orders: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Return the RFM metrics, each scored from 1 to `num_buckets` by the fraction of customers ranked strictly lower.

    Ties get the same score. Customers are counted per value first, so only distinct values are sorted.
    """
    customers = materialize(compute_rfm_metrics(orders, as_of))
    rank_exprs = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = customers.select(
        "*", F.posexplode(F.array(*rank_exprs.values())).alias("measure", "merit")
    )
    value_counts = unpivoted.groupBy("measure", "merit").count()
    ranked, totals = with_cumulative_sums(
        value_counts, ["measure", "merit"], reached=F.col("count")
    )
    # All metrics share one cumulative sum, so each preceding metric offsets it by the number of customers.
    num_customers = totals["reached"] // len(rank_exprs)
    num_lower = (
        F.col("reached")
        - F.col("count")
        - F.col("measure").cast("bigint") * num_customers
    )
    score = (
        1 + F.floor(F.try_divide(num_lower * num_buckets, F.lit(num_customers)))
    ).cast("int")
    return (
        skew_join(
            unpivoted,
            ranked.select("measure", "merit", score.alias("score")),
            ["measure", "merit"],
        )
        .groupBy(*customers.columns)
        .agg(
            *(
                F.max(F.when(F.col("measure") == metric_index, F.col("score"))).alias(
                    name
                )
                for metric_index, name in enumerate(rank_exprs)
            )
        )
    )


def rfm_segment_migration(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Count customers by their segments at `start` and `end`, and sum their revenue between the two dates.

    The segment at a date is based on all prior orders. Customers new in the period have `from_segment` "None".
    """
    is_before_start = F.col("order_date") < timestamp_ntz_literal(start)
    amount = F.col("total_amount")
    customers = (
        filter_customer_orders(orders)
        .filter(F.col("order_date") < timestamp_ntz_literal(end))
        .groupBy("user_id")
        .agg(
            _segment(
                F.count_if(is_before_start),
                sum_if(is_before_start, amount, AMOUNT_TOTAL),
            ).alias("from_segment"),
            _segment(F.count("*"), F.sum(amount)).alias("to_segment"),
            sum_if(~is_before_start, amount, AMOUNT_TOTAL).alias("added"),
        )
    )
    return customers.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("users"),
        F.sum("added").cast(AMOUNT_TOTAL).alias("added_revenue"),
    )


def _segment(frequency: Column, monetary: Column) -> Column:
    return F.when(frequency == 0, NO_SEGMENT).otherwise(
        customer_segment(frequency, monetary)
    )
