"""Monthly column profiling, used to detect drift in null rates and cardinality."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.measures import sum_if
from shoplake.functions.nulls import has
from shoplake.functions.times import month_start
from shoplake.operators.unions import union_all
from shoplake.schemas import ARRIVED_AT


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and max string length per arrival month and column.

    Columns of the same type are profiled together, so each is read once and none has to be cast to string.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.select(*columns).dtypes:
        columns_by_type[data_type].append(name)
    with_month = df.withColumn("arrival_month", month_start(ARRIVED_AT))
    return union_all(
        _profile_columns_of_type(with_month, names, data_type)
        for data_type, names in columns_by_type.items()
    )


def _profile_columns_of_type(
    df: DataFrame, columns: list[str], data_type: str
) -> DataFrame:
    unpivoted = df.unpivot("arrival_month", columns, "column_name", "value")
    length = F.length("value") if data_type == "string" else F.lit(None).cast("int")
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("arrival_month", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(~has("value"), F.col("count")).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(length).alias("max_length"),
        )
    )
