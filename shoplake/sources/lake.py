"""Batch reads and writes for a data lake with bronze, silver and gold layers under one root folder."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplake.sources.scratch import scratch_folder
from shoplake.sources.storage import Folder
from shoplake.sources.table import STREAM_FOLDER, WHOLE_TABLE, Batch, Table, Version

# Row hash column stored by tables that deduplicate on append. It is hidden from readers.
FINGERPRINT = "_fingerprint"


class MissingTableError(LookupError):
    """Raised when a required table has not been written yet."""


@dataclass(frozen=True)
class Lake:
    """Tables addressed as `<root>/<layer>/<name>`."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared storage that lasts for the lifetime of the application."""
        return cls(spark, scratch_folder(spark))

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def bronze(self, name: str) -> Table:
        """Return the bronze table `name`, which holds all raw rows as ingested."""
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        """Return the silver table `name`, which holds typed and cleaned rows."""
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        """Return the gold table `name`, which holds business-level results."""
        return self.table("gold", name)


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not yet visible to readers."""

    table: Table
    version: Version
    path: str

    def count(self) -> int:
        """Count the written rows from the Parquet footers, without rescanning the source."""
        return (
            self.table.spark.read.schema(self.version.schema).parquet(self.path).count()
        )

    def publish(self) -> None:
        self.table.publish(self.version)


def optional_table_scan(table: Table) -> DataFrame | None:
    """Read the table, or return None if it was never written. An unreadable table still raises an error."""
    version = table.current()
    return table.read(version).drop(FINGERPRINT) if version.exists else None


def table_scan(table: Table) -> DataFrame:
    """Read the table's current snapshot. Later writes don't affect the returned DataFrame."""
    df = optional_table_scan(table)
    if df is None:
        raise MissingTableError(f"There is no table at {table.path}")
    return df


def create_if_absent(table: Table, schema: StructType) -> None:
    """Create an empty table if none exists, so that it can be read before the first load."""
    base_version = table.current()
    if not base_version.exists:
        table.publish(base_version.successor(base_version.evolved_schema(schema), {}))


def append_evolving(rows: DataFrame, table: Table) -> int:
    """Atomically append `rows` and return the row count. Columns are matched by name, and new ones are added.

    Empty input writes nothing and leaves the schema unchanged.
    """
    base_version = _appendable_version(table)
    if rows.isEmpty():
        return 0
    staged = _stage(rows, table, base_version, base_version.folders())
    staged.publish()
    return staged.count()


def append_batch(rows: DataFrame, table: Table, batch: Batch) -> None:
    """Append a batch idempotently, skipping it if it has already been committed to the table."""
    base_version = _appendable_version(table)
    if not base_version.holds_batch(batch):
        _stage(rows, table, base_version, base_version.folders(), batch).publish()


def stage_overwrite(rows: DataFrame, table: Table) -> StagedWrite:
    """Stage a full overwrite of the table, to be published once related tables are also ready."""
    base_version = table.current()
    if STREAM_FOLDER in base_version.folders():
        base_version = replace(base_version, batches=_streamed_batches(table))
    return _stage(rows, table, base_version, kept_folders=[])


def publish_together(writes: Sequence[StagedWrite]) -> None:
    """Atomically publish staged writes to tables in one layer. If the job stops midway, none becomes visible."""
    release_id = uuid.uuid4().hex
    for write in writes:
        write.table.publish(write.version, release_id)
    if writes:
        writes[0].table.releases.write_new_text(release_id, "")


def overwrite_evolving(rows: DataFrame, table: Table) -> None:
    """Atomically overwrite the table. Existing columns missing from `rows` are retained as nulls."""
    stage_overwrite(rows, table).publish()


def replace_and_scan(rows: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table and read it back."""
    overwrite_evolving(rows, table)
    return table_scan(table)


def publish_gold(report_df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Overwrite the gold table `name` with `report_df` and read it back."""
    return replace_and_scan(report_df, lake.gold(name))


def export_parquet(table: Table, target_path: str) -> None:
    """Export the table's current snapshot as plain Parquet files with a uniform schema, for external tools.

    A `_SUCCESS` file marks the export as complete. An earlier export from this run is overwritten. Other files
    are never deleted: if `target_path` contains any, `FileExistsError` is raised.
    """
    df = table_scan(table)
    Folder(table.spark, target_path).refill(
        lambda: df.write.parquet(target_path, mode="append")
    )


def adopt_parquet(path: str, table: Table) -> None:
    """Register existing Parquet data as a new table. The files are never copied or modified."""
    empty_version = Version()
    schema = empty_version.evolved_schema(table.spark.read.parquet(path).schema)
    table.publish(empty_version.successor(schema, {WHOLE_TABLE: [path]}))


def adopt_table(source_table: Table, table: Table) -> None:
    """Create `table` as a shallow clone of the current version of `source_table`, sharing its data files."""
    source_version = source_table.current()
    paths = [source_table.locate(folder) for folder in source_version.folders()]
    table.publish(Version().successor(source_version.schema, {WHOLE_TABLE: paths}))


def _streamed_batches(table: Table) -> list[list[int]]:
    """Return the batch ID ranges committed by Spark's file sink, so a stream resumed after a rewrite skips them."""
    log_files = Folder(
        table.spark, f"{table.locate(STREAM_FOLDER)}/_spark_metadata"
    ).names()
    batch_ids = [
        int(batch_id)
        for name in log_files
        if (batch_id := name.removesuffix(".compact")).isdigit()
    ]
    return [[0, max(batch_ids)]] if batch_ids else []


def _appendable_version(table: Table) -> Version:
    version = table.current()
    if STREAM_FOLDER in version.folders() or set(version.partitions) - {WHOLE_TABLE}:
        raise ValueError(
            f"{table.path} is kept by a stream or a merge, and can't be appended to"
        )
    return version


def _stage(
    rows: DataFrame,
    table: Table,
    base_version: Version,
    kept_folders: list[str],
    batch: Batch | None = None,
) -> StagedWrite:
    folder = table.new_folder()
    version = base_version.successor(
        base_version.evolved_schema(rows.schema),
        {WHOLE_TABLE: [*kept_folders, folder]},
        batch,
    )
    rows.write.parquet(table.locate(folder))
    return StagedWrite(table, version, table.locate(folder))
