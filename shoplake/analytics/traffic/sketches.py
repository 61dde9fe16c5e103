"""Single-pass approximate traffic metrics that use fixed-size sketches to avoid shuffling the events."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import is_view
from shoplake.functions.nulls import has
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_products

DWELL_TIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A frequent-items sketch with n counters has an error of at most 3.5 / n of the row count. This many counters
# per potential heavy hitter keep the error below a tenth of the share threshold.
COUNTERS_PER_HEAVY_HITTER = 40
# Partial sketches are first merged in this many groups, so that no single task receives them all.
MERGE_GROUPS = 256


def approx_stay_quantiles(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count product views that have a dwell time and estimate p50, p90 and p99 dwell time, per category."""
    views = events.filter(
        has("user_id", "product_id") & is_view() & (F.col("stay_duration") >= 0)
    )
    quantiles = F.percentile_approx(
        "stay_duration", list(DWELL_TIME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        skew_join(
            views.select("product_id", "stay_duration"),
            current_products(products, "category_id"),
            "product_id",
        )
        .groupBy("category_id")
        .agg(
            F.count("*").alias("views"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DWELL_TIME_QUANTILES)
            ),
        )
    )


def approx_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = ("user_id", "product_id", "ip"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that account for at least `min_share` of a field's non-null rows, with approximate counts.

    The cutoff is 75% of `min_share`, so no qualifying value is missed and none below half of `min_share` is reported.
    """
    num_counters = F.lit(math.ceil(COUNTERS_PER_HEAVY_HITTER / min_share))
    values = (
        events.select(*(F.col(name).cast("string") for name in fields))
        .unpivot([], list(fields), "field", "value")
        .filter(has("value"))
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
    )
    sketches = (
        values.groupBy("field", "merge_group")
        .agg(
            F.count("*").alias("total"),
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), num_counters
            ).alias("sketch"),
        )
        .groupBy("field")
        .agg(
            F.sum("total").alias("total"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
        )
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return (
        sketches.select("field", "total", F.inline(top_items))
        .filter(F.col("count") >= F.col("total") * min_share * 0.75)
        .select(
            "field",
            F.col("item").alias("field_value"),
            "total",
            F.col("count").alias("approx_events"),
        )
    )
