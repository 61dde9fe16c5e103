"""Exactly-once streaming ingestion of landed CSV files into the bronze layer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from shoplake.functions.casts import parse_fields
from shoplake.schemas import EVENT_FIELDS, to_ddl
from shoplake.sources.csv_files import EXPORT_DIALECT
from shoplake.sources.lake import append_batch
from shoplake.sources.landing import with_fields
from shoplake.sources.storage import Folder
from shoplake.sources.table import (
    STREAM_FOLDER,
    WHOLE_TABLE,
    SchemaConflictError,
    Table,
)
from shoplake.streaming.runner import for_each_batch


def csv_stream_scan(
    spark: SparkSession,
    folder: str,
    fields: dict[str, str] = EVENT_FIELDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the tracker CSV files that land in `folder` as a stream of events.

    The first line of each file is always skipped, as are empty or space-only lines. Every other line produces a row.
    Fields are mapped by position, and extra ones are ignored. A field that is missing or can't be cast becomes null
    without affecting the rest of the row. Large files are split across tasks.
    """
    lines = (
        _build_stream_reader(spark, {}, files_per_batch)
        .text(folder)
        .filter(~_is_first_line())
    )
    records = lines.filter(F.trim("value") != "").select(
        F.col("value").alias("line_text")
    )
    return with_fields(
        records, {name: index for index, name in enumerate(fields)}
    ).select(*parse_fields(fields))


def export_stream_scan(
    spark: SparkSession,
    folder: str,
    fields: dict[str, str] = EVENT_FIELDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like `csv_stream_scan`, for files written by `csv_export`, which may contain multiline fields."""
    return (
        _build_stream_reader(spark, EXPORT_DIALECT, files_per_batch)
        .schema(to_ddl(fields))
        .csv(folder)
    )


def stream_append(stream: DataFrame, table: Table) -> DataStreamWriter:
    """Append `stream` to `table`. Raises `SchemaConflictError` if the table exists with different columns."""
    version = table.current()
    if version.exists and set(version.schema.names) != set(stream.columns):
        raise SchemaConflictError(
            f"{table.path} has the columns {version.schema.names}, not {stream.columns}"
        )
    return stream_append_evolving(stream, table)


def stream_append_evolving(stream: DataFrame, table: Table) -> DataStreamWriter:
    """Append `stream` to `table` with schema evolution, adding any columns that are new since the last run.

    Spark's file sink commits each batch atomically, and a restart resumes from the checkpoint stored with the
    table. If another job, such as a data erasure, has since rewritten the streamed rows, the stream falls back
    to batch appends.
    """
    version = table.current()
    if version.exists and version.folders() != [STREAM_FOLDER]:
        if not Folder(table.spark, table.progress_path).names():
            raise ValueError(
                f"{table.path} is written by batch jobs, and can't take a stream as well"
            )
        return for_each_batch(
            stream, table, lambda batch_df, batch: append_batch(batch_df, table, batch)
        )
    schema = version.evolved_schema(stream.schema)
    if schema != version.schema:
        Folder(table.spark, table.locate(STREAM_FOLDER)).create()
        table.publish(version.successor(schema, {WHOLE_TABLE: [STREAM_FOLDER]}))
    return stream.writeStream.format("parquet").options(
        path=table.locate(STREAM_FOLDER), checkpointLocation=table.progress_path
    )


def _is_first_line() -> Column:
    """Return a predicate that is true for the first line of each file in a text stream.

    Streams don't support row numbering, and Spark's CSV reader drops whitespace-only lines before it looks for the
    header. This check therefore runs as a vectorized Python UDF that receives only one hash per line.
    """

    def mark_split_starts(split_hashes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = None
        for batch in map(np.asarray, split_hashes):
            yield pa.array(
                np.append(batch[:1] != previous_hash, batch[1:] != batch[:-1])
            )
            previous_hash = batch[-1] if len(batch) else previous_hash

    file_path = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    return F.arrow_udf(mark_split_starts, "boolean").asNondeterministic()(
        F.xxhash64(file_path, offset)
    ) & (offset == 0)


def _build_stream_reader(
    spark: SparkSession, dialect: dict[str, str], files_per_batch: int | None
) -> DataStreamReader:
    # The default maxFileAge permanently skips files a week older than the newest, which could drop restored files.
    reader = spark.readStream.options(
        **dialect, recursiveFileLookup="true", maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
