"""Array literals for embedding constant lookup tables in expressions."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_array(values: Iterable[float | Decimal], data_type: str) -> Column:
    """Build a constant array of finite numbers.

    The values enter the plan as one JSON string that the optimizer constant-folds into a single literal,
    so long arrays don't slow down query planning.
    """
    return F.from_json(F.lit(f"[{','.join(map(str, values))}]"), f"array<{data_type}>")
