"""File system operations for the lake, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_owned_paths: set[str] = set()


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._name = spark, path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def depth(self) -> int:
        """Return the number of path components from the file system root to this folder."""
        return self._files.makeQualified(self._path).depth()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def create_scratch(self) -> str:
        """Create a temporary subfolder and return its path. It is deleted when the application exits."""
        scratch_name = self.reserve("shoplake-")
        self._files.mkdirs(self._child(scratch_name))
        self._files.deleteOnExit(self._child(scratch_name))
        return f"{self._name}/{scratch_name}"

    def reserve(self, prefix: str) -> str:
        """Return a unique subfolder name and register it as owned by this process, without creating the folder."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _owned_paths.add(f"{self._name}/{name}")
        return name

    def refill(self, write: Callable[[], None]) -> None:
        """Overwrite the folder using `write`. Raises `FileExistsError` if it has files this process doesn't own."""
        # Delete the _SUCCESS marker first, so a partially deleted folder never looks complete.
        existing_paths = [
            f"{self._name}/{name}"
            for name in sorted(self.names(), key=lambda name: name != "_SUCCESS")
        ]
        if not all(map(is_own, existing_paths)):
            raise FileExistsError(
                f"{self._name} holds files that this run didn't write"
            )
        for path in existing_paths:
            remove_if_owned(self._spark, path)
        write()
        _owned_paths.update(f"{self._name}/{name}" for name in self.names())

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def parquet_files(self) -> dict[str, int]:
        """Return the size of each Parquet file at or below this path, keyed by its path with this prefix removed."""
        prefix_length = len(self._files.makeQualified(self._path).toString())
        sizes = {}
        pending = list(self._files.listStatus(self._path))
        while pending:
            entry = pending.pop()
            if entry.isDirectory():
                pending += self._files.listStatus(entry.getPath())
            elif (path := entry.getPath().toString()).endswith(".parquet"):
                sizes[path[prefix_length:]] = entry.getLen()
        return sizes

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, or an empty list if the folder doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises `FileExistsError` if `name` already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self._path, name)


def is_own(path: str) -> bool:
    """Return whether this process created `path` or one of its parent folders."""
    parts = path.split("/")
    return any(
        "/".join(parts[:depth]) in _owned_paths for depth in range(1, len(parts) + 1)
    )


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder only if this process created it. Return False, leaving it untouched, otherwise."""
    if not is_own(path):
        return False
    target = Folder(spark, path)
    if target._files.exists(target._path) and not target._files.delete(
        target._path, True
    ):
        raise OSError(f"{path} could not be removed")
    _owned_paths.discard(path)
    return True
