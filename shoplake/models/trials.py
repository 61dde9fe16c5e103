"""Estimate the incremental profit of promotions from randomized trials with a holdout group.

Randomization makes the two arms otherwise comparable, so the difference in mean profit estimates the treatment effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.measures import label_by_rules, coalesce_zero, sum_if
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_orders, current_products

# Minimum number of orders placed before the first trial for each customer segment.
SEGMENT_MIN_ORDERS = {"frequent": 6, "returning": 3, "occasional": 1}


def promotion_trial_uplift(
    trials: DataFrame, sales: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the arm sizes, `extra_profit` per offer and its standard error for each promotion and `customer_kind`.

    A trial's profit sums the customer's order lines during the trial, net of discounts and at current costs, or is 0.
    Lines lacking a positive quantity, a price or a cost are ignored. A statistic is null if an arm has too few trials.
    """
    first_trial_date = trials.agg(F.min("start_date")).first()[0]
    prior_orders = current_orders(orders, "user_id", "order_date").filter(
        F.to_date("order_date") < F.lit(first_trial_date)
    )
    segment_rules = {
        segment: F.col("count") >= min_orders
        for segment, min_orders in SEGMENT_MIN_ORDERS.items()
    }
    outcomes = _with_profit(trials, sales, products)
    customers = skew_join(
        outcomes,
        prior_orders.groupBy("user_id").count(),
        "user_id",
        "left",
        profile=trials,
    )
    treatment_profit, holdout_profit = (
        F.when(F.col("is_holdout") == arm, F.col("profit")) for arm in (False, True)
    )
    return customers.groupBy(
        "promotion_id", label_by_rules(segment_rules, "new").alias("customer_kind")
    ).agg(
        F.count(treatment_profit).alias("offered"),
        F.count(holdout_profit).alias("held_out"),
        (F.avg(treatment_profit) - F.avg(holdout_profit)).alias("extra_profit"),
        F.sqrt(
            _variance_of_mean(treatment_profit) + _variance_of_mean(holdout_profit)
        ).alias("standard_error"),
    )


def _with_profit(trials: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each trial's `profit`. Sales are pre-aggregated by customer and day to bound the join fan-out."""
    margin = F.col("quantity") * (F.col("unit_price") - F.col("cost_price"))
    daily_profit = (
        skew_join(
            sales.filter(F.col("quantity") > 0),
            current_products(products, "cost_price"),
            "product_id",
        )
        .groupBy("user_id", F.to_date("sold_at").alias("day"))
        .agg(
            F.sum(margin - coalesce_zero("discount_amount", "decimal(10,2)")).alias(
                "profit"
            )
        )
    )
    is_during_trial = F.col("day").between(F.col("start_date"), F.col("end_date"))
    return (
        skew_join(trials, daily_profit, "user_id", "left")
        .groupBy("user_id", "trial_id", "promotion_id", "is_holdout")
        .agg(sum_if(is_during_trial, F.col("profit"), "double").alias("profit"))
    )


def _variance_of_mean(values: Column) -> Column:
    return F.try_divide(F.var_samp(values), F.count(values))
