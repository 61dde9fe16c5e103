"""A versioned Parquet table with atomic commits.

Spark's built-in append and overwrite modes expose or delete files while a job is still running. Here every
write goes to a new folder, and is committed only once a numbered manifest in `_versions` references it:

    <table>/_versions/3.json     the manifest: the schema and data folders of this version
    <table>/write-<id>/          the immutable Parquet files of one write
    <table>/_progress/           the checkpoint of the stream that writes to the table, if any

A failed job leaves an orphaned folder that no version references, so readers never see it. Versions of several
tables can be committed atomically through a shared marker in `_releases`, next to the tables. A table supports
one writer at a time.
"""

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.sources.storage import Folder

log = logging.getLogger(__name__)

# Partition key for all folders of an unpartitioned table.
WHOLE_TABLE = ""
STREAM_FOLDER = "stream"

_WRITE_PREFIX = "write-"


class SchemaConflictError(ValueError):
    """Raised when the incoming schema is incompatible with the table schema."""


class Batch(NamedTuple):
    """An idempotency key for detecting replayed batches: the batch number and an optional stream id."""

    number: int
    stream: str | None = None


@dataclass(frozen=True)
class Version:
    """A table snapshot. An empty schema means that the table doesn't exist yet."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    partitions: dict[str, list[str]] = field(default_factory=dict)
    # Inclusive ranges of committed batch numbers, and the id of their source stream.
    batches: list[list[int]] = field(default_factory=list)
    stream: str | None = None

    @property
    def exists(self) -> bool:
        return len(self.schema) > 0

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the folders of the given partitions, or of all partitions by default."""
        selected = self.partitions if partitions is None else partitions
        return [
            folder
            for partition in selected
            for folder in self.partitions.get(partition, [])
        ]

    def holds_batch(self, batch: Batch | None) -> bool:
        """Return whether `batch` is already committed.

        Raises `ValueError` if the table belongs to another stream, as batch numbers aren't comparable across streams.
        """
        if batch is None:
            return False
        if self.stream not in (None, batch.stream):
            raise ValueError(
                f"The table is fed by the stream {self.stream}; restore its checkpoint or start anew"
            )
        is_committed = any(start <= batch.number <= end for start, end in self.batches)
        if is_committed:
            log.info("Batch %d was written before and is skipped", batch.number)
        return is_committed

    def successor(
        self,
        schema: StructType,
        partitions: dict[str, list[str]],
        batch: Batch | None = None,
    ) -> "Version":
        next_version = replace(
            self, number=self.number + 1, schema=schema, partitions=partitions
        )
        if batch is None:
            return next_version
        ranges = []
        for start, end in sorted([*self.batches, [batch.number, batch.number]]):
            ranges.append(
                [
                    ranges.pop()[0] if ranges and ranges[-1][1] + 1 == start else start,
                    end,
                ]
            )
        return replace(next_version, batches=ranges, stream=batch.stream)

    def evolved_schema(self, incoming: StructType) -> StructType:
        """Return the schema with new `incoming` columns appended. Raises `SchemaConflictError` on a type change."""
        columns = {column.name.lower(): column for column in self.schema}
        for column in incoming.toNullable():
            existing = columns.setdefault(column.name.lower(), column)
            if existing.dataType != column.dataType:
                raise SchemaConflictError(
                    f"Column {column.name} is stored as {existing.dataType.simpleString()}, "
                    f"but the new rows have {column.dataType.simpleString()}"
                )
        return StructType(list(columns.values()))


class Table:
    """A versioned table at a path. See `sources.lake` and `sources.merge` for read and write operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.progress_path = f"{path}/_progress"
        self.releases = Folder(spark, f"{path.rpartition('/')[0]}/_releases")
        self._versions = Folder(spark, f"{path}/_versions")

    def current(self) -> Version:
        """Return the latest snapshot not pending a release, with the highest version number, pending or not."""
        latest = self._latest_number()
        for number in range(latest, 0, -1):
            manifest = json.loads(self._versions.read_text(_version_file_name(number)))
            if not manifest.get("release") or self.releases.contains(
                manifest["release"]
            ):
                schema = StructType.fromJson(manifest["schema"])
                # A manifest may instead record only `last_batch`, the end of a contiguous range starting at 0.
                batches = (
                    manifest.get("batches", [])
                    if manifest.get("last_batch") is None
                    else [[0, manifest["last_batch"]]]
                )
                return Version(
                    latest,
                    schema,
                    manifest["partitions"],
                    batches,
                    manifest.get("stream"),
                )
        return Version(latest)

    def publish(self, version: Version, release: str | None = None) -> None:
        """Commit `version`, making it visible to readers immediately or once the `release` marker exists.

        Raises `FileExistsError` if a concurrent writer committed first.
        """
        manifest = {
            "schema": version.schema.jsonValue(),
            "partitions": version.partitions,
            "batches": version.batches,
            "stream": version.stream,
            "release": release,
        }
        self._versions.write_new_text(
            _version_file_name(version.number), json.dumps(manifest)
        )

    def read(
        self, version: Version, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read `version` with its explicit schema, so columns missing from older files are null."""
        return self.read_folders(version, version.folders(partitions))

    def read_folders(self, version: Version, folders: Iterable[str]) -> DataFrame:
        """Read the given folders, or individual data files, of `version`."""
        paths = [self.locate(folder) for folder in folders]
        if not paths:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in version.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return (
            self.spark.read.schema(version.schema)
            .parquet(*paths)
            .select(*version.schema.names)
        )

    def new_folder(self) -> str:
        """Reserve a unique folder name for one write."""
        return Folder(self.spark, self.path).reserve(_WRITE_PREFIX)

    def locate(self, folder: str) -> str:
        """Resolve a manifest entry to a path. Managed folders use relative paths so that a lake can be moved."""
        return f"{self.path}/{folder}" if _is_managed_folder(folder) else folder

    def files(self, folders: Iterable[str]) -> dict[str, int]:
        """Return the size of each data file in `folders`, keyed by its path in manifest format."""
        listings = (
            (folder, Folder(self.spark, self.locate(folder)).parquet_files())
            for folder in folders
        )
        return {
            folder + suffix: size
            for folder, sizes in listings
            for suffix, size in sizes.items()
        }

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and orphaned writes, and of superseded files in partly referenced writes."""
        referenced = set(self.current().folders())
        unused = []
        prefixes = {
            "/".join(parts[:depth])
            for parts in (name.split("/") for name in referenced)
            for depth in (1, 2)
        }
        pending = list(
            filter(_is_managed_folder, Folder(self.spark, self.path).names())
        )
        while pending:
            if (name := pending.pop()) in referenced:
                continue
            if name in prefixes:
                children = Folder(self.spark, self.locate(name)).names()
                pending += [
                    f"{name}/{child}"
                    for child in children
                    if not child.startswith(("_", "."))
                ]
            else:
                unused.append(self.locate(name))
        return sorted(unused)

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search. Numbers are contiguous, so no listing is needed."""
        number, step = 0, 1
        while step:
            if self._versions.contains(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


def _is_managed_folder(folder: str) -> bool:
    return folder == STREAM_FOLDER or folder.startswith(_WRITE_PREFIX)


def _version_file_name(number: int) -> str:
    return f"{number}.json"
