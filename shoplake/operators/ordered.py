"""Running aggregates and as-of joins for window partitions too large to sort in a single task.

A plain window shuffles all rows of a key to one task. Here a hot key is split into contiguous ranges (slices).
Each slice is pre-aggregated, a small window over these partial aggregates computes each slice's initial value
from the preceding slices, and the row-level window is then partitioned by key and slice. The task count scales
with the input, so the number of rows per task stays bounded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.functions.times import SECONDS_PER_HOUR, hour_number
from shoplake.operators.skew import find_hot_keys, find_hot_levels, as_key_list
from shoplake.operators.unions import union_all
from shoplake.session import estimate_sort_tasks

COPIES = "copies"

_SLICE = "_slice"
_IS_ROW = "_is_row"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` up to the current row, including ties.

    `aggregate` must be able to merge its own partial results, as `F.sum`, `F.min` and `F.max` can.
    `backward` accumulates in descending order. `exclusive` excludes the current row and requires an ordering
    without ties.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    backward: bool = False
    exclusive: bool = False


def hot_key_slices(
    profile: DataFrame, keys: str | Sequence[str], slice_by: Column
) -> Column | None:
    """Return `slice_by` for the hot keys in `profile`. Other keys are not sliced, which is cheaper."""
    is_hot = find_hot_keys(profile, keys)
    return None if is_hot is None else F.when(is_hot, slice_by)


def time_slices(
    profile: DataFrame, keys: str | Sequence[str], time_col: str = "timestamp"
) -> Column | None:
    """Slice the hot keys in `profile` by hour, or by second where a single hour is still hot."""
    hour = hour_number(time_col)
    is_hot, is_hot_hour = find_hot_levels(
        profile, as_key_list(keys), [*as_key_list(keys), hour]
    )
    if is_hot is None:
        return None
    hourly_slices = F.when(is_hot, hour * SECONDS_PER_HOUR)
    if is_hot_hour is None:
        return hourly_slices
    return hourly_slices + F.when(
        is_hot_hour, F.minute(time_col) * 60 + F.second(time_col)
    ).otherwise(0)


def with_running_aggregates(
    rows: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str],
    slices: Column | None,
    distinct: bool = False,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure, partitioned by `keys` and sorted by `order_by` ascending.

    `slices` must be non-decreasing in that order. It is null for all rows of an unsliced key.

    With `distinct`, rows are deduplicated before aggregation and counted in `copies`. Slicing can't spread
    duplicates across tasks, so sliced keys are deduplicated first. Other keys reuse the window's shuffle.
    """
    keys = as_key_list(keys)
    order_by = as_key_list(order_by)
    num_partitions = estimate_sort_tasks(rows)
    values = {name: measure.value for name, measure in measures.items()}
    deduplicate = _deduplicate_with_counts if distinct else lambda df: df
    if distinct:
        rows = rows.withColumn(COPIES, F.lit(1))
    if slices is None:
        return _apply_running_aggregates(
            deduplicate(_repartition_by_keys(rows, keys, num_partitions)).withColumns(
                values
            ),
            measures,
            keys,
            order_by,
        )

    rows = rows.withColumns({_SLICE: slices, _IS_ROW: F.lit(True)})
    sliced = deduplicate(rows.filter(has(_SLICE)))
    partial_aggs = sliced.groupBy(*keys, _SLICE).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    seed_rows = _apply_running_aggregates(
        partial_aggs, measures, keys, [_SLICE], exclusive=True
    ).withColumn(_IS_ROW, F.lit(False))
    input_dfs = [rows.filter(~has(_SLICE)), sliced] if distinct else [rows]
    seeded = deduplicate(
        _repartition_by_keys(
            union_all([*input_dfs, seed_rows]), [*keys, _SLICE], num_partitions
        )
    ).withColumns(
        {
            name: F.when(F.col(_IS_ROW), value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
    aggregated = _apply_running_aggregates(
        seeded, measures, [*keys, _SLICE], order_by, first_by=[_IS_ROW]
    )
    return aggregated.filter(F.col(_IS_ROW)).drop(_SLICE, _IS_ROW)


def with_previous(
    rows: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str],
    slices: Column | None,
) -> DataFrame:
    """Deduplicate `rows` and add `previous`, a struct of the `order_by` columns of the key's preceding row.

    The `order_by` columns must uniquely identify each distinct row within a key.
    """
    previous = RunningAggregate(F.max, F.struct(*order_by), exclusive=True)
    return with_running_aggregates(
        rows, keys, order_by, slices, distinct=True, previous=previous
    ).drop(COPIES)


def as_of_join(
    rows: DataFrame,
    timeline: DataFrame,
    keys: str | Sequence[str],
    time_col: str,
    slices: Column | None,
) -> DataFrame:
    """Join each distinct row to its key's latest `timeline` row at or before `time_col`.

    Adds the duplicate count `copies`, and `as_of`: a struct of the timeline's non-key columns, or null if there
    is no match. Ties on time go to the greatest entry, comparing the other columns from left to right. Both
    inputs are unioned and processed in one sorted pass, so the cost doesn't depend on the entries per key.
    """
    payload_cols = timeline.drop(*as_key_list(keys), time_col).columns
    combined = union_all([rows, timeline.withColumn("_is_entry", F.lit(True))])
    latest_entry = RunningAggregate(
        F.max, F.when(has("_is_entry"), F.struct(time_col, *payload_cols))
    )
    matched = with_running_aggregates(
        combined, keys, time_col, slices, distinct=True, as_of=latest_entry
    )
    return matched.filter(~has("_is_entry")).select(*rows.columns, COPIES, "as_of")


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.drop(COPIES).columns).agg(F.sum(COPIES).alias(COPIES))


def _apply_running_aggregates(
    rows: DataFrame,
    measures: dict[str, RunningAggregate],
    partition: Sequence[str],
    order_by: Sequence[str],
    first_by: Sequence[str] = (),
    exclusive: bool = False,
) -> DataFrame:
    """Replace each measure column with its running aggregate. `first_by` always sorts first and ascending."""

    def build_window(measure: RunningAggregate) -> WindowSpec:
        direction = F.desc if measure.backward else F.asc
        window = Window.partitionBy(*partition).orderBy(
            *first_by, *map(direction, order_by)
        )
        if exclusive or measure.exclusive:
            return window.rowsBetween(Window.unboundedPreceding, -1)
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    return rows.withColumns(
        {
            name: measure.aggregate(name).over(build_window(measure))
            for name, measure in measures.items()
        }
    )
