"""Bronze-to-silver cleaning rules: type coercion and required id columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.casts import coerce_types
from shoplake.functions.measures import sum_if
from shoplake.functions.nulls import has
from shoplake.schemas import PRICE


@dataclass(frozen=True)
class CleaningSpec:
    """Rules that drop rows missing a `required` value and set values that fail type coercion to null."""

    types: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        return coerce_types(df.filter(has(*self.required)), self.types)

    def audit(self, df: DataFrame) -> DataFrame:
        """Return one row with the counts of `input_rows` and of `nulled_values` caused by coercing the retained rows."""
        typed_columns = [name for name in self.types if name in df.columns]
        non_null_count = sum(
            (F.col(name).isNotNull().cast("int") for name in typed_columns), F.lit(0)
        )
        coerced = coerce_types(
            df.withColumns({"_filled": non_null_count, "_kept": has(*self.required)}),
            self.types,
        )
        return coerced.agg(
            F.count("*").alias("input_rows"),
            sum_if(F.col("_kept"), F.col("_filled") - non_null_count).alias(
                "nulled_values"
            ),
        )


PRODUCT_CLEANING = CleaningSpec(
    {"base_price": PRICE, "weight": "double"}, required=("product_id",)
)
EVENT_CLEANING = CleaningSpec(
    {"timestamp": "timestamp_ntz", "stay_duration": "int"}, required=("user_id",)
)


def clean_products(products: DataFrame) -> DataFrame:
    """Drop products without an id and cast price and weight to numeric types. All versions are retained."""
    return PRODUCT_CLEANING.apply(products)


def clean_clickstream(events: DataFrame) -> DataFrame:
    """Drop events without a user id and cast `timestamp` and `stay_duration`. Events are not deduplicated."""
    return EVENT_CLEANING.apply(events)
