"""Ratios, totals and labels shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(
    numerator: Column, denominator: Column, scale: int | None = None
) -> Column:
    """Return a percentage as a double, or null if `denominator` is 0. Rounds half up if `scale` is given."""
    rate = safe_divide(numerator, denominator) * 100
    return rate if scale is None else F.round(rate, scale)


def inventory_days(
    price: Column, cost: Column, units_sold: int = 5, period_days: int = 365
) -> Column:
    """Compute whole days of inventory for stock worth `price`, given `units_sold` at `cost` over `period_days`.

    Returns null if `cost` is null or 0.
    """
    return F.round(F.try_divide(price, cost * units_sold) * period_days).try_cast(
        "bigint"
    )


def label_by_rules(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the first label whose condition is true, otherwise `default`. Null conditions are treated as false."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    """Cast `value` to `data_type`, replacing null (such as a sum over no rows) with 0."""
    return F.coalesce(value, F.lit(0)).cast(data_type)


def sum_if(condition: Column, value: Column, data_type: str = "bigint") -> Column:
    """Sum `value` over the rows in a group that match `condition`, returning 0 if there are none."""
    return coalesce_zero(F.sum(F.when(condition, value)), data_type)


def exact_mean(value: Column | str) -> Column:
    """Return the mean of a decimal column as a double, avoiding the rounding to six places that `avg` applies."""
    return safe_divide(F.sum(value), F.count(value))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each of `columns`, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]
