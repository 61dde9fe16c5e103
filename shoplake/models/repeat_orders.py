"""Predict repeat orders from the recency, frequency and monetary value (RFM) of each customer's order history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.customers.rfm import filter_customer_orders
from shoplake.functions.measures import sum_if
from shoplake.functions.times import days_since, timestamp_ntz_literal
from shoplake.models.logistic import fit_logistic_regression

# Half-life of the exponential decay applied to order weights. Decay keeps frequency and value comparable between
# training and scoring, even though the order history is longer at scoring time.
HALF_LIFE_DAYS = 60

_FEATURES = ["recency", "tenure", "frequency", "recent_frequency", "value"]


def repeat_order_prediction(
    orders: DataFrame, cutoff: date, horizon_days: int = 30
) -> DataFrame:
    """Predict each existing customer's `probability` of ordering in the `horizon_days` starting at `cutoff`.

    The model is trained on a snapshot from `horizon_days` earlier, so no order on or after `cutoff` leaks into training.
    `ordered_again` is the ground-truth label, as far as `orders` covers the horizon.
    """
    customer_orders = filter_customer_orders(orders)
    history = customer_orders.filter(
        F.col("order_date") < timestamp_ntz_literal(cutoff)
    )
    training = _build_customer_features(
        history, cutoff - timedelta(horizon_days), horizon_days
    )
    probability = fit_logistic_regression(
        training, [F.col(name) for name in _FEATURES], "ordered_again"
    )
    return _build_customer_features(customer_orders, cutoff, horizon_days).select(
        "user_id", "prior_orders", "ordered_again", probability.alias("probability")
    )


def _build_customer_features(
    orders: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build customer features at the start of `as_of`, labeled by whether an order follows within `horizon_days`."""
    age_days = days_since(F.col("order_date"), as_of)
    is_prior = age_days > 0
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    feature_exprs = [
        F.min(F.when(is_prior, age_days)),
        1 - F.min(F.when(is_prior, weight)),
        sum_if(is_prior, weight, "double"),
        F.count_if(age_days.between(1, horizon_days)),
        F.greatest(
            sum_if(is_prior, weight * F.col("total_amount"), "double"), F.lit(0.0)
        ),
    ]
    customers = orders.groupBy("user_id").agg(
        F.count_if(is_prior).alias("prior_orders"),
        (F.count_if(age_days.between(1 - horizon_days, 0)) > 0).alias("ordered_again"),
        *(
            F.log1p(expr).alias(name)
            for name, expr in zip(_FEATURES, feature_exprs, strict=True)
        ),
    )
    return customers.filter(F.col("prior_orders") > 0)
