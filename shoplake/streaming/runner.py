"""Run streams as bounded jobs and merge their micro-batches into tables."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shoplake.sources.merge import merge_into
from shoplake.sources.storage import Folder
from shoplake.sources.table import Batch, Table
from shoplake.sources.upkeep import accumulate


def bounded_stream_run(writer: DataStreamWriter, timeout: float | None = None) -> None:
    """Run a stream until all currently available input is processed.

    If that takes more than `timeout` seconds, the stream is stopped and `TimeoutError` is raised.
    Committed batches are kept, and the next run resumes from the checkpoint.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        if query.awaitTermination(timeout) is False:
            raise TimeoutError(f"The stream had input left after {timeout} seconds")
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, table: Table, handler: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Call `handler` with each micro-batch and its `Batch` identifier, storing the checkpoint with `table`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            Folder(table.spark, table.progress_path).read_text("metadata")
        )["id"]
        handler(batch_df, Batch(batch_id, stream_id))

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", table.progress_path
    )


def accumulate_stream(
    changes: DataFrame, table: Table, combine: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Append each micro-batch to `table` exactly once with `accumulate`. Use when batches span the whole key space."""
    return for_each_batch(
        changes, table, lambda df, batch: accumulate(df, table, combine, batch)
    )


def merge_stream(
    changes: DataFrame,
    table: Table,
    partition: Column,
    combine: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Merge each micro-batch of `changes` into `table` exactly once with `merge_into`.

    The table holds the stream's state. A watermark would drop late events, and a state store without one would
    grow unbounded on the executors. Instead, old partitions stay in storage until a late event updates them.
    """
    return for_each_batch(
        changes,
        table,
        lambda df, batch: merge_into(df, table, partition, combine, batch),
    )
