"""Product price, cost and category history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.operators.cleaning import clean_products
from shoplake.operators.ordered import (
    RunningAggregate,
    time_slices,
    with_previous,
    with_running_aggregates,
)
from shoplake.operators.versions import current_rows
from shoplake.schemas import UPDATED_AT


def get_product_versions(products: DataFrame, *columns: str) -> DataFrame:
    """Return `product_id`, `updated_at` and `columns`, deduplicated to the last-arriving row for each version."""
    return clean_products(current_rows(products, ["product_id", UPDATED_AT], columns))


def product_price_history(products: DataFrame) -> DataFrame:
    """Return one row per period in which a product's category, price and cost were unchanged.

    A period runs from its first version (inclusive) to `valid_to` (exclusive). The last period is open-ended.
    """
    slices = time_slices(products.filter(has("product_id")), "product_id", UPDATED_AT)
    tracked_attributes = F.struct(
        "category_id", F.col("base_price").alias("price"), "cost_price"
    )
    versions = get_product_versions(
        products, "category_id", "base_price", "cost_price"
    ).select("product_id", UPDATED_AT, tracked_attributes.alias("terms"))
    changes = (
        with_previous(versions, "product_id", [UPDATED_AT, "terms"], slices)
        .filter(~F.col("terms").eqNullSafe(F.col("previous.terms")))
        .drop("previous")
    )
    periods = with_running_aggregates(
        changes,
        "product_id",
        UPDATED_AT,
        slices,
        period_no=RunningAggregate(F.sum, F.lit(1)),
        valid_to=RunningAggregate(
            F.min, F.col(UPDATED_AT), backward=True, exclusive=True
        ),
    )
    return periods.select(
        "product_id",
        F.col("period_no").cast("int"),
        "terms.*",
        F.col(UPDATED_AT).alias("valid_from"),
        "valid_to",
    )
