"""Incremental writes to partitioned tables that read and write only the affected partitions.

Partitions are defined by a column expression, such as a date. It must never be null, must be the same in every
write to a table, and must assign rows that are merged together to the same partition.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.skew import find_hot_keys
from shoplake.session import estimate_sort_tasks
from shoplake.sources.lake import FINGERPRINT
from shoplake.sources.storage import Folder
from shoplake.sources.table import WHOLE_TABLE, Batch, Table, Version

_PARTITION = "part"
_HASH = "_hash"


@dataclass(frozen=True)
class IdBlockPartitioning:
    """Partitioning by blocks of `size` consecutive IDs, so that recent IDs fall in only a few partitions.

    Blocks wrap around after `count` partitions, which bounds the partition count when IDs are sparse. For the best
    partition pruning, choose `size * count` to cover the ID range over the table's lifetime.
    """

    size: int = 4_000_000
    count: int = 256

    def of(self, column: str) -> Column:
        return F.pmod(F.floor(F.col(column) / self.size), F.lit(self.count))


DEFAULT_ID_PARTITIONING = IdBlockPartitioning()


def read_affected_partitions(
    table: Table, df: DataFrame, partition_expr: Column
) -> DataFrame:
    """Read the existing partitions affected by `df`. The result has no columns if the table doesn't exist."""
    base_version = _partitioned_version(table)
    return table.read(
        base_version, _find_affected_partitions(base_version, df, partition_expr)
    ).drop(FINGERPRINT)


def merge_into(
    changes_df: DataFrame,
    table: Table,
    partition_expr: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
    profile: DataFrame | None = None,
) -> None:
    """Overwrite the affected partitions with `merge_fn` applied to the union of their rows and `changes_df`.

    Other partitions are not rewritten. Readers see the previous version until the merge commits, and a `batch`
    that is already committed is skipped. `changes_df` is scanned twice: to find the affected partitions, then
    to merge. `profile` is an optional cheaper DataFrame for the first scan, and must cover the same partitions.
    """
    base_version = _partitioned_version(table)
    if base_version.holds_batch(batch):
        return
    # Reject column type changes, which the union below would silently coerce.
    base_version.evolved_schema(changes_df.schema)
    affected_partitions = _find_affected_partitions(
        base_version, changes_df if profile is None else profile, partition_expr
    )
    merged_df = merge_fn(
        changes_df.unionByName(
            table.read(base_version, affected_partitions), allowMissingColumns=True
        )
    )
    schema = base_version.evolved_schema(merged_df.schema)
    # Rebalance to split large partitions across multiple tasks.
    written_partitions = _write_partitions(
        _with_partition_name(merged_df, partition_expr).hint("rebalance", _PARTITION),
        table,
    )
    unchanged_partitions = {
        name: base_version.partitions[name]
        for name in base_version.partitions.keys() - affected_partitions
    }
    table.publish(
        base_version.successor(schema, unchanged_partitions | written_partitions, batch)
    )


def append_unseen(df: DataFrame, table: Table, partition_expr: Column) -> None:
    """Idempotently append the distinct rows of `df` that are not already in the table.

    Rows are compared on all columns with null-safe equality. Each row is stored with a fingerprint, which is the only
    column read from existing data. Existing files are not rewritten. Only rows that fall in an existing partition are
    checked against the table, and a single shuffle both deduplicates `df` and partitions it for writing.
    """
    base_version = _partitioned_version(table)
    schema = base_version.evolved_schema(
        df.withColumn(FINGERPRINT, _fingerprint(df)).schema
    )
    new_df = _deduplicate_hot_rows(df)
    if affected_partitions := _find_affected_partitions(
        base_version, df, partition_expr
    ):
        in_existing_partition = _name(partition_expr).isin(sorted(affected_partitions))
        unmatched_df = _exclude_stored_rows(
            new_df.filter(in_existing_partition),
            table.read(base_version, affected_partitions),
        )
        new_df = new_df.filter(~in_existing_partition).unionByName(unmatched_df)
    distinct_df = _range_partition_distinct(
        _with_partition_name(new_df, partition_expr), estimate_sort_tasks(df)
    )
    written_partitions = _write_partitions(
        distinct_df.withColumn(FINGERPRINT, _fingerprint(df)), table
    )
    updated_partitions = {
        name: base_version.folders([name]) + folders
        for name, folders in written_partitions.items()
    }
    table.publish(
        base_version.successor(schema, base_version.partitions | updated_partitions)
    )


def _find_affected_partitions(
    version: Version, df: DataFrame, partition_expr: Column
) -> set[str]:
    """Return the existing partitions affected by `df`. The collect is bounded by the number of dates or ID blocks."""
    if not version.partitions:
        return set()
    values_df = df.select(partition_expr.alias(_PARTITION)).distinct()
    return {
        name for (name,) in values_df.select(F.col(_PARTITION).cast("string")).collect()
    } & version.partitions.keys()


def _fingerprint(df: DataFrame) -> Column:
    """Hash each row's JSON with SHA-256. Nulls are omitted, so hashes survive new columns. Adding 0 normalizes -0."""
    values = {
        name: F.col(name) + 0 if dtype in ("float", "double") else F.col(name)
        for name, dtype in df.dtypes
    }
    json_options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    }
    return F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*(values[name].alias(name) for name in sorted(values))),
                json_options,
            ),
            256,
        )
    )


def _exclude_stored_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop rows already in `existing_df`. Semi-joining first lets Spark avoid shuffling it for a small batch."""
    if FINGERPRINT not in existing_df.columns:
        raise ValueError(
            "The table was written without fingerprints; copy it to a new one with append_unseen"
        )
    fingerprinted_df = df.withColumn(FINGERPRINT, _fingerprint(df))
    duplicates_df = existing_df.select(FINGERPRINT).join(
        fingerprinted_df.select(FINGERPRINT), FINGERPRINT, "left_semi"
    )
    return fingerprinted_df.join(duplicates_df, FINGERPRINT, "left_anti").drop(
        FINGERPRINT
    )


def _deduplicate_hot_rows(df: DataFrame) -> DataFrame:
    """Deduplicate only the rows that repeat often enough to skew a shuffle."""
    is_hot = find_hot_keys(df, df.columns)
    return (
        df if is_hot is None else df.filter(~is_hot).union(df.filter(is_hot).distinct())
    )


def _range_partition_distinct(df: DataFrame, num_tasks: int | None) -> DataFrame:
    """Range-partition evenly and deduplicate. Each task gets a few adjacent table partitions or part of a large one."""
    hashed_df = df.withColumn(_HASH, F.hash(*df.columns))
    range_cols = [_PARTITION, _HASH]
    repartitioned_df = (
        hashed_df.repartitionByRange(num_tasks, *range_cols)
        if num_tasks
        else hashed_df.repartitionByRange(*range_cols)
    )
    return repartitioned_df.distinct().drop(_HASH)


def _partitioned_version(table: Table) -> Version:
    version = table.current()
    if WHOLE_TABLE in version.partitions:
        raise ValueError(
            f"{table.path} was written without partitions, and can't be merged into"
        )
    return version


def _name(partition_expr: Column) -> Column:
    return F.coalesce(
        partition_expr.cast("string"),
        F.raise_error("Every row needs a partition, but one has null"),
    )


def _with_partition_name(df: DataFrame, partition_expr: Column) -> DataFrame:
    return df.withColumn(_PARTITION, _name(partition_expr))


def _write_partitions(df: DataFrame, table: Table) -> dict[str, list[str]]:
    """Write `df` partitioned by its `_PARTITION` column, and return a mapping of partition names to folders."""
    folder = table.new_folder()
    df.write.partitionBy(_PARTITION).parquet(table.locate(folder))
    prefix = f"{_PARTITION}="
    partition_folders = [
        child
        for child in Folder(table.spark, table.locate(folder)).names()
        if child.startswith(prefix)
    ]
    return {
        unquote(child.removeprefix(prefix)): [f"{folder}/{child}"]
        for child in partition_folders
    }
