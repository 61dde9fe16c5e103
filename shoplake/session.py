"""Spark session setup, and helpers for sizing and running jobs."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 10

# Input size per task, in Parquet bytes: the minimum that justifies a separate task, and the target maximum.
MIN_TASK_BYTES = 512 * 1024
MAX_TASK_BYTES = 128 * 1024 * 1024
# Target input size for a task that holds all its rows in memory. Grouping and sorting expands them about 40x.
SORT_TASK_BYTES = 8 * 1024 * 1024
# Above this task count, shuffle tracking overhead outweighs the cost of spilling.
MAX_SORT_TASKS = 50_000

# These settings never affect results; the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops, batches and restarted streams rerun the same plans. These two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("shoplake").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across actions, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks or output files for `df` from the size of its input files."""
    size_bytes = estimated_bytes(df)
    parallelism = min(shuffle_partitions(df.sparkSession), size_bytes // MIN_TASK_BYTES)
    return max(1, parallelism, math.ceil(size_bytes / MAX_TASK_BYTES))


def estimate_sort_tasks(df: DataFrame) -> int | None:
    """Estimate the tasks needed to group and sort `df` in memory, or return None if Spark's default is enough.

    Spark sizes tasks by compressed shuffle bytes, capped at the session's shuffle partition count. This estimate
    sums the plan's leaf nodes of known size, since the estimate for a whole plan multiplies with every join.
    """
    spark = df.sparkSession
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    num_tasks = math.ceil(
        sum(size for size in leaf_sizes if size < default_size) / SORT_TASK_BYTES
    )
    is_small = num_tasks <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return (
        None
        if is_small
        else min(num_tasks, max(MAX_SORT_TASKS, shuffle_partitions(spark)))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def iterate_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run one independent Spark job per item concurrently, so that small jobs don't leave the cluster idle.

    Blocks until all jobs finish. The iterator yields results in input order and raises at the first failed job.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return (future.result() for future in futures)


def run_until_failure(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Like `iterate_concurrently`, but a failure cancels the running and future Spark jobs of all later items."""
    sc, items = spark.sparkContext, list(items)
    job_group_ids = [uuid.uuid4().hex for _ in items]

    def run_in_job_group(index: int) -> Result:
        sc.setJobGroup(job_group_ids[index], str(items[index]), interruptOnCancel=True)
        try:
            return job(items[index])
        except Exception:
            for group_id in job_group_ids[index + 1 :]:
                sc._jsc.sc().cancelJobGroupAndFutureJobs(group_id)
            raise

    return iterate_concurrently(spark, run_in_job_group, range(len(items)))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Return the results of `iterate_concurrently` as a list, or raise the first error."""
    return list(iterate_concurrently(spark, job, items))


def run_jobs_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> tuple:
    """Run the given callables concurrently and return their results in order."""
    return tuple(iterate_concurrently(spark, lambda job: job(), jobs))
