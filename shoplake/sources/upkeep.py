"""Compaction and cleanup for tables that grow by small writes. Run these between a table's other writes."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoplake.session import run_concurrently
from shoplake.sources.lake import append_batch
from shoplake.sources.storage import Folder, remove_if_owned
from shoplake.sources.table import STREAM_FOLDER, WHOLE_TABLE, Batch, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_FOLDERS = 8


def compact(
    table: Table, max_folders: int = MAX_FOLDERS, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files into files of `target_bytes` in each partition with more than `max_folders` folders.

    Files of at least half that size are skipped, as are those managed by Spark's file sink. The data and the record
    of committed batches don't change, and readers see the old files until the new ones are committed.
    """
    base = table.current()
    fragmented = [
        name
        for name, folders in base.partitions.items()
        if len(folders) > max_folders and folders != [STREAM_FOLDER]
    ]

    def compact_partition(name: str) -> tuple[str, list[str]]:
        retained, small_files = [], {}
        for folder in base.partitions[name]:
            file_sizes = table.files([folder])
            large_files = [
                file for file, size in file_sizes.items() if 2 * size >= target_bytes
            ]
            retained += [folder] if len(large_files) == len(file_sizes) else large_files
            small_files |= {
                file: file_sizes[file] for file in file_sizes.keys() - large_files
            }
        if len(small_files) < 2:
            return name, base.partitions[name]
        df = table.read_folders(base, sorted(small_files)).coalesce(
            math.ceil(sum(small_files.values()) / target_bytes)
        )
        return name, [*retained, _write_data_folder(df, table)]

    partitions = base.partitions | dict(
        run_concurrently(table.spark, compact_partition, fragmented)
    )
    if partitions != base.partitions:
        table.publish(base.successor(base.schema, partitions))


def accumulate(
    changes: DataFrame,
    table: Table,
    combine: Callable[[DataFrame], DataFrame],
    batch: Batch,
) -> None:
    """Append a batch to a merge-on-read table, at a cost that scales with the batch rather than the table.

    Readers apply `combine` to the stored rows, so it must accept its own output. Only the combined batch is appended.
    Recent writes are periodically compacted into one, skipping older writes that are larger than all later ones
    together, so each row is rewritten a logarithmic number of times.
    """
    append_batch(combine(changes), table, batch)
    base = table.current()
    folders = base.folders()
    if len(folders) <= MAX_FOLDERS:
        return
    sizes = [Folder(table.spark, table.locate(folder)).size() for folder in folders]
    compact_from = next(
        (index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])),
        len(sizes),
    )
    if len(folders) - compact_from > MAX_FOLDERS:
        compacted_folder = _write_data_folder(
            combine(table.read_folders(base, folders[compact_from:])), table
        )
        table.publish(
            base.successor(
                base.schema, {WHOLE_TABLE: [*folders[:compact_from], compacted_folder]}
            )
        )


def expire(table: Table) -> list[str]:
    """Delete unreferenced data written by this run, and return the remaining unreferenced paths.

    The library never deletes data from earlier runs, so those paths are left to the storage retention policy.
    DataFrames that were read from the table before its last write may fail afterwards.
    """
    return [
        path
        for path in table.unused_folders()
        if not remove_if_owned(table.spark, path)
    ]


def file_counts(table: Table) -> tuple[int, int]:
    """Return the counts of referenced and unreferenced data files in the table."""
    return len(table.files(table.current().folders())), len(
        table.files(table.unused_folders())
    )


def _write_data_folder(df: DataFrame, table: Table) -> str:
    folder = table.new_folder()
    df.write.parquet(table.locate(folder))
    return folder
