"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

import tempfile
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from shoplake.sources.storage import Folder, remove_if_owned

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    On a cluster, it must be configured with `spark.checkpoint.dir`. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder that lasts for the lifetime of the application."""
    return Folder(spark, shared_folder(spark)).create_scratch()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder. This is the fastest way to persist state between iterations."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back, truncating its lineage.

    Writing Parquet gives downstream joins accurate size statistics. A checkpoint keeps the original plan's
    size estimate, which multiplies with every join.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with a dict of the aggregate `metrics` computed over all its rows."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        materialized_df.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .first()
        .asDict(),
    )


class Workspace:
    """Context manager for the intermediate tables of a multi-step job, which are deleted on exit.

    Inside the block, Spark also deletes each step's shuffle files as soon as the step finishes, so peak disk usage
    follows the largest step rather than the sum of all steps. Use `materialize` for data that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        self._cleanup_before = self._spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, self._cleanup_before)
        for folder in self._folders:
            remove_if_owned(self._spark, folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for the duration of the `with` block."""
        self._folders.append(scratch_folder(self._spark))
        return _write_and_read_back(df, self._folders[-1])


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
