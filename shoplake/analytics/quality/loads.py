"""Audit of the rows missed by an incremental load with an exclusive high-water mark."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.functions.times import timestamp_ntz_literal
from shoplake.operators.unions import union_all
from shoplake.schemas import ARRIVED_AT, UPDATED_AT
from shoplake.sources.incremental import INITIAL_MARK


def missed_rows_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the nightly load's high-water `mark` and its loaded and missed row counts, per table and arrival date."""
    batch_keys = ["table_name", "arrival_date"]
    arrivals = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.to_date(ARRIVED_AT).alias("arrival_date"),
            UPDATED_AT,
        )
        for name, df in tables.items()
    )
    prior_days = (
        Window.partitionBy("table_name")
        .orderBy("arrival_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_marks = (
        arrivals.groupBy(*batch_keys)
        .agg(F.max(UPDATED_AT).alias("newest"))
        .select(
            *batch_keys,
            F.greatest(
                F.max("newest").over(prior_days), timestamp_ntz_literal(INITIAL_MARK)
            ).alias("mark")
        )
    )
    # Safe to broadcast: there is one high-water mark per table and calendar day, regardless of data volume.
    return (
        arrivals.join(F.broadcast(high_water_marks), batch_keys)
        .groupBy(*batch_keys, "mark")
        .agg(
            F.count("*").alias("arrived_rows"),
            F.count_if(F.col(UPDATED_AT) > F.col("mark")).alias("loaded_rows"),
            F.count_if(F.col(UPDATED_AT) <= F.col("mark")).alias("late_rows"),
            F.count_if(~has(UPDATED_AT)).alias("undated_rows"),
        )
    )
