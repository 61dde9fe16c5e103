"""Top-down forecasting of daily unit sales per category.

A single category's daily sales are too noisy to estimate weekly seasonality or a trend, so both are fitted on
shop-wide daily totals and the forecast is allocated to categories by their recent share of sales.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.sales.lines import daily_category_units
from shoplake.functions.measures import coalesce_zero
from shoplake.functions.nulls import has
from shoplake.functions.times import days_since
from shoplake.sources.scratch import materialize

# All history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 56
# Minimum history needed to separate a trend from weekly seasonality.
MIN_TREND_DAYS = 28


def category_demand_forecast(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    start: date,
    days: int = 28,
) -> DataFrame:
    """Return `forecast_units` and `actual_units` per category for `days` days from `start`, fitting on earlier days."""
    daily_sales = materialize(
        daily_category_units(orders, order_items, products).filter(has("category_id"))
    )
    history = daily_sales.withColumn(
        "age", days_since(F.col("sale_date"), start)
    ).filter(F.col("age") > 0)
    shop_units, weighted_total = forecast_series(history, days)
    forecast = (
        history.groupBy("category_id")
        .agg((F.sum(_weighted_units()) / (weighted_total or 1.0)).alias("share"))
        .select(
            "*", F.posexplode(F.lit(shop_units.tolist())).alias("ahead", "shop_units")
        )
        .withColumn("sale_date", F.date_add(F.lit(start), "ahead"))
    )
    return forecast.join(daily_sales, ["category_id", "sale_date"], "left").select(
        "category_id",
        "sale_date",
        coalesce_zero("units").alias("actual_units"),
        (F.col("share") * F.col("shop_units")).alias("forecast_units"),
    )


def forecast_series(sales: DataFrame, days: int) -> tuple[np.ndarray, float]:
    """Return the next `days` daily totals (linear trend times weekday factor) and the weighted historical total.

    `sales` holds `units` by `age` in days; missing days since the oldest count as zero sales. The weighted
    least-squares fit needs only three aggregates per weekday.
    """
    units, age = _weighted_units(), F.col("age")
    weekday_stats = (
        sales.groupBy(F.pmod(-age, F.lit(7)))
        .agg(F.sum(units), F.sum(-age * units), F.max(age))
        .collect()
    )
    weekday, weighted_sums, time_moments, max_ages = (
        np.array(weekday_stats, float).reshape(-1, 4).T
    )
    past_days = np.arange(-int(max_ages.max(initial=1)), 0)
    future_days = np.arange(days)
    weights = 0.5 ** (-past_days / HALF_LIFE_DAYS)
    num_terms = 2 if len(past_days) >= MIN_TREND_DAYS else 1
    design = np.vander(past_days, num_terms)
    trend = np.linalg.solve(
        (design.T * weights) @ design,
        [time_moments.sum(), weighted_sums.sum()][-num_terms:],
    )
    observed = np.bincount(weekday.astype(int), weighted_sums, minlength=7)
    expected = np.bincount(
        past_days % 7, weights * np.polyval(trend, past_days), minlength=7
    )
    weekday_factors = np.divide(observed, expected, out=np.ones(7), where=expected > 0)
    return np.maximum(np.polyval(trend, future_days), 0) * weekday_factors[
        future_days % 7
    ], float(weighted_sums.sum())


def _weighted_units() -> Column:
    return F.col("units") * F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)
