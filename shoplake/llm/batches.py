"""Helpers for applying a NumPy function to each document inside Spark tasks, in bounded batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from types import SimpleNamespace
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.session import shuffle_partitions

Item = TypeVar("Item")

ROWS_PER_BATCH = 100_000
DOCUMENTS_PER_BATCH = 500


def chunk_by_weight(
    items: Iterable[Item], weight_func: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Chunk consecutive items, yielding each chunk once its total weight reaches `limit`. Items weigh at least 1."""
    chunk, total_weight = [], 0
    for item in items:
        chunk.append(item)
        total_weight += max(1, weight_func(item))
        if total_weight >= limit:
            yield chunk
            chunk, total_weight = [], 0
    if chunk:
        yield chunk


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches. An array of structs must be non-null and becomes one NumPy array per field."""
    for batch in batches:
        yield from zip(*map(_iter_column_values, batch.columns), strict=True)


def flat_map_documents(
    df: DataFrame, func: Callable[..., Sequence], output_ddl: str
) -> DataFrame:
    """Map each row to zero or more rows containing its `doc_id` and the columns in `output_ddl`.

    `doc_id` must be the first column. `func` takes the other values and returns equal-length sequences, one per column.
    """
    schema = StructType.fromDDL(f"doc_id long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def flat_map_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = ((doc_id, *func(*values)) for doc_id, *values in records(batches))
        for chunk in chunk_by_weight(
            (row for row in results if len(row[1])),
            lambda row: len(row[1]),
            ROWS_PER_BATCH,
        ):
            doc_ids, *columns = zip(*chunk, strict=True)
            yield pa.record_batch(
                [
                    np.repeat(doc_ids, list(map(len, columns[0]))),
                    *map(_concat_parts, columns),
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(flat_map_partition, schema)


def map_documents(
    df: DataFrame, func: Callable[..., Sequence], output_ddl: str
) -> DataFrame:
    """Map each row to its `doc_id`, which must be the first column, and the result of `func` on the other values."""
    schema = StructType.fromDDL(f"doc_id long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = ((doc_id, *func(*values)) for doc_id, *values in records([batch]))
            for chunk in chunk_by_weight(results, lambda _: 1, DOCUMENTS_PER_BATCH):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk, strict=True)],
                    schema=arrow_schema,
                )

    return df.mapInArrow(map_partition, schema)


def estimate_bucket_count(texts: DataFrame, bytes_per_bucket: int) -> int:
    """Return a bucket count targeting `bytes_per_bucket` bytes of `text` each, at least one per shuffle partition."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(total_bytes / bytes_per_bucket),
    )


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], output_ddl: str
) -> DataFrame:
    """Apply `func` to each bucket. Buckets are partitioned round-robin because hashing so few keys would cause skew."""
    repartitioned = df.repartitionById(shuffle_partitions(df.sparkSession), "bucket")
    return repartitioned.groupBy("bucket").applyInArrow(func, output_ddl)


def _concat_parts(parts: Sequence[Sequence]) -> Sequence:
    return (
        np.concatenate(parts)
        if isinstance(parts[0], np.ndarray)
        else [item for part in parts for item in part]
    )


def _iter_column_values(column: pa.Array) -> Iterator[Any]:
    if not (
        pa.types.is_list(column.type) and pa.types.is_struct(column.type.value_type)
    ):
        return (value.as_py() for value in column)
    fields = {
        field.name: column.values.field(field.name).to_numpy()
        for field in column.type.value_type
    }
    offsets = column.offsets.to_pylist()
    return (
        SimpleNamespace(**{name: values[start:end] for name, values in fields.items()})
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    )
