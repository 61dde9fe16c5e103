"""Predicates and aggregate expressions for clickstream events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.measures import percentage
from shoplake.schemas import ADD_TO_CART, PURCHASE, VIEW


def is_view() -> Column:
    return F.col("action") == VIEW


def is_cart() -> Column:
    return F.col("action") == ADD_TO_CART


def is_purchase() -> Column:
    return F.col("action") == PURCHASE


def action_indicators() -> list[Column]:
    """Return 0/1 indicator columns `views` and `purchases` that can be added to stored counts."""
    return [
        is_view().cast("bigint").alias("views"),
        is_purchase().cast("bigint").alias("purchases"),
    ]


def conversion_rate() -> Column:
    """Purchases per 100 views, from the columns `purchases` and `views`."""
    return percentage(F.col("purchases"), F.col("views")).alias("conversion_rate")


def earliest(field: str) -> Column:
    """Return the earliest non-null `field` in a group. Null timestamps sort first; ties use the smallest value."""
    return F.min(_timestamped_value(field))[field]


def latest(field: str) -> Column:
    """Return the latest non-null `field` in a group. Ties use the largest value."""
    return F.max(_timestamped_value(field))[field]


def _timestamped_value(field: str) -> Column:
    return F.when(F.col(field).isNotNull(), F.struct("timestamp", field))
