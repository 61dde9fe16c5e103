"""Cluster rows for data skipping based on Parquet min/max statistics."""

import math
from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shoplake.functions.literals import number_array
from shoplake.operators.skew import row_salt
from shoplake.session import estimate_task_count

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Approximate number of Z-order cells per file, so that files can be split close to their target size.
_CELLS_PER_FILE = 256
_MAX_BITS_PER_COLUMN = 20
# Extra bits that break ties between rows in the same cell, so that a large cell can span files.
_TIEBREAK_BITS = 20
_CURVE_BITS = 63 - _TIEBREAK_BITS
# Number of keys sampled per file to estimate quantiles and file boundaries, and the cap on the total sample size.
_SAMPLES_PER_FILE = 500
_MAX_SAMPLES = 8_000_000


def zorder_cluster(
    df: DataFrame,
    columns: Sequence[str],
    files: int | None = None,
    keep_together: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Repartition `df` into about `files` sorted partitions, each covering a narrow range of all `columns`.

    Multiple columns must be numeric and are mapped onto a Z-order curve. The curve uses quantile buckets instead
    of raw values, so that outliers and hot keys don't compress the other values into a few cells.

    Rows with the same key may span adjacent partitions, so even a hot key is written by many tasks.
    Set `keep_together` to guarantee that they land in a single partition instead.

    `files` may be omitted for file-backed DataFrames, whose size is known without evaluating them. Only `columns`
    are scanned up front: to count the rows, unless an approximate `row_count` is given, and to sample keys.
    """
    files = files or estimate_task_count(df)
    tiebreak = F.pmod(
        F.hash(*columns) if keep_together else row_salt(df), F.lit(2**_TIEBREAK_BITS)
    )
    if len(columns) == 1 and not isinstance(
        df.select(*columns).schema[0].dataType, NumericType
    ):
        range_partitioned = df.withColumn("_tiebreak", tiebreak).repartitionByRange(
            files, *columns, "_tiebreak"
        )
        return range_partitioned.sortWithinPartitions(*columns).drop("_tiebreak")

    bits = math.ceil(math.log2(files * _CELLS_PER_FILE) / len(columns))
    bits = min(bits, _MAX_BITS_PER_COLUMN, _CURVE_BITS // len(columns))
    fraction = min(files * _SAMPLES_PER_FILE, _MAX_SAMPLES) / max(
        df.count() if row_count is None else row_count, 1
    )
    sample = (
        df.select(*columns)
        .sample(min(1.0, fraction), seed=0)
        .withColumn("_hash", F.hash(*columns))
        .toArrow()
    )
    types = dict(df.dtypes)
    buckets, sample_buckets = zip(
        *(
            _quantile_buckets(name, types[name], sample[name], 2**bits)
            for name in columns
        ),
        strict=True,
    )

    sample_salts = (
        sample["_hash"].to_numpy()
        if keep_together
        else np.random.default_rng(0).integers(2**31, size=len(sample))
    )
    sample_z_values = _interleave_bits(
        sample_buckets, bits, lambda values, bit: values >> bit & 1
    )
    file_bounds = _quantile_bounds(
        sample_z_values * 2**_TIEBREAK_BITS + sample_salts % 2**_TIEBREAK_BITS, files
    )

    bucket_columns = {f"_bucket{index}": bucket for index, bucket in enumerate(buckets)}
    z_value = _interleave_bits(
        list(map(F.col, bucket_columns)),
        bits,
        lambda value, bit: F.getbit(value, F.lit(bit)).cast("long"),
    )
    encoded = df.withColumns(bucket_columns).withColumn("_curve", z_value)
    encoded = encoded.withColumn(
        "_position", F.col("_curve") * 2**_TIEBREAK_BITS + tiebreak
    )
    with_file_id = encoded.withColumn(
        "_file", _binary_search_bounds(F.col("_position"), file_bounds, "bigint")
    )
    return (
        with_file_id.repartitionById(files, "_file")
        .sortWithinPartitions("_curve", *columns)
        .select(*df.columns)
    )


def file_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row `count` by `columns` and `file_no`. The table must have been produced by a single write."""
    file_no = F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("int")
    counts_by_file = (
        df.select(*columns, "_metadata.file_name")
        .groupBy(*columns, "file_name")
        .count()
    )
    return counts_by_file.select(*columns, file_no.alias("file_no"), "count")


def _quantile_buckets(
    name: str, data_type: str, sample: pa.ChunkedArray, num_buckets: int
) -> tuple[Column, np.ndarray]:
    """Return a column's quantile bucket expression and the bucket ids of the sampled keys. Nulls go to bucket 0.

    The bounds are exact values. `percentile_approx` uses doubles, which lose precision on large ids.
    """
    values = sample.drop_null().to_numpy()
    bounds = _quantile_bounds(values[np.isfinite(values.astype(float))], num_buckets)
    sample_buckets = np.zeros(len(sample), np.int64)
    sample_buckets[sample.is_valid().to_numpy()] = np.searchsorted(
        bounds[1:], values, "right"
    )
    return _binary_search_bounds(F.col(name), bounds, data_type), sample_buckets


def _quantile_bounds(values: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the lower bounds of `num_buckets` roughly equal-frequency buckets, or an empty array for empty input."""
    return (
        np.sort(values)[np.arange(num_buckets) * len(values) // num_buckets]
        if len(values)
        else values
    )


def _binary_search_bounds(value: Column, bounds: np.ndarray, data_type: str) -> Column:
    """Return the index of the last bound <= `value`, or 0 if none. Bounds are referenced once to keep the plan small."""
    lookup = number_array(bounds.tolist(), data_type)
    steps = number_array(
        [2**bit for bit in reversed(range((len(bounds) - 1).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(lookup, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def _interleave_bits(
    buckets: Sequence[Numbers], bits: int, get_bit: Callable[[Numbers, int], Numbers]
) -> Numbers:
    z_value = 0
    for bit in reversed(range(bits)):
        for bucket in buckets:
            z_value = z_value * 2 + get_bit(bucket, bit)
    return z_value
