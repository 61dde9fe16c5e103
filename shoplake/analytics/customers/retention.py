"""Retention metrics: monthly cohort retention and rolling active users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.measures import coalesce_zero, percentage, sum_if
from shoplake.functions.nulls import has
from shoplake.functions.times import month_start
from shoplake.operators.versions import current_orders, current_users
from shoplake.schemas import AMOUNT_TOTAL


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the percentage of users who ordered, and their revenue, per signup month and offset (`month_no`)."""
    user_cohorts = (
        current_users(users, "signup_date")
        .filter(has("signup_date"))
        .select("user_id", month_start("signup_date").alias("cohort_month"))
    )
    # Pre-aggregate to one row per user and month so high-volume accounts don't skew the cohort join.
    monthly_spend = (
        current_orders(orders, "user_id", "order_date", "total_amount")
        .groupBy("user_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("total_amount").alias("spent"))
    )
    cohort_activity = (
        monthly_spend.join(user_cohorts, "user_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            (_month_number("order_month") - _month_number("cohort_month")).alias(
                "month_no"
            ),
        )
        .agg(
            F.count("*").alias("buyers"),
            coalesce_zero(F.sum("spent"), AMOUNT_TOTAL).alias("revenue"),
        )
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_no",
        "cohort_users",
        "buyers",
        "revenue",
        percentage(F.col("buyers"), F.col("cohort_users")).alias("retention_pct"),
    )


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute `new_users` and the exact distinct user count of each trailing window for every day with activity.

    A user is counted once per window, on the active day whose previous active day falls before the window.
    Aggregating active days by that gap is therefore sufficient, and avoids exploding user rows per window.
    """
    max_window_days = max(window_days)
    active_days = (
        events.filter(has("user_id", "timestamp"))
        .select("user_id", F.to_date("timestamp").alias("day"))
        .distinct()
    )
    # Each window partition has at most one row per calendar day, regardless of the user's event volume.
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    gap_counts = (
        active_days.withColumn("pause", gap_days)
        .groupBy(
            "day",
            (~has("pause")).alias("is_new"),
            F.least("pause", F.lit(max_window_days)).alias("pause"),
        )
        .count()
    )
    age, user_count = F.col("age"), F.col("count")
    return (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max_window_days - 1)))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            F.min(age).alias("idle_days"),
            sum_if((age == 0) & F.col("is_new"), user_count).alias("new_users"),
            *(
                sum_if((age < n) & (age + F.col("pause") >= n), user_count).alias(
                    f"active_{n}d"
                )
                for n in window_days
            ),
        )
        .filter(F.col("idle_days") == 0)
        .drop("idle_days")
    )


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
