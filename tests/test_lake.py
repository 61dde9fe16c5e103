"""Tests for lake tables: schema evolution and atomic writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoplake.session import create_local_dataframe
from shoplake.sources.lake import (
    Lake,
    MissingTableError,
    adopt_parquet,
    append_batch,
    append_evolving,
    create_if_absent,
    export_parquet,
    optional_table_scan,
    overwrite_evolving,
    stage_overwrite,
    table_scan,
)
from shoplake.sources.merge import append_unseen, merge_into
from shoplake.sources.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    Workspace,
    scratch_folder,
    shared_folder,
)
from shoplake.sources.table import Batch, SchemaConflictError
from shoplake.sources.upkeep import (
    MAX_FOLDERS,
    accumulate,
    compact,
    expire,
    file_counts,
)
from tests.support import (
    to_multiset,
    inject_task_failure,
    collect_by_key,
    get_physical_plan,
    setting,
)


@pytest.fixture
def table(lake):
    return lake.bronze("things")


def add_up(rows):
    return rows.groupBy("day", "key").agg(F.sum("n").alias("n"))


def make_counts_table(spark, *rows):
    return create_local_dataframe(spark, rows, "day string, key int, n bigint")


def test_scanning_missing_table_returns_none_or_raises(table):
    assert optional_table_scan(table) is None
    with pytest.raises(MissingTableError):
        table_scan(table)


def test_append_matches_columns_by_name_and_adds_new_columns(spark, table):
    assert (
        append_evolving(
            create_local_dataframe(spark, [(1, "x"), (1, "x")], "a int, b string"),
            table,
        )
        == 2
    )
    assert (
        append_evolving(
            create_local_dataframe(spark, [(True, 2)], "c boolean, A int"), table
        )
        == 1
    )
    assert table_scan(table).columns == ["a", "b", "c"]
    assert to_multiset(table_scan(table)) == {(1, "x", None): 2, (2, None, True): 1}


def test_empty_append_does_not_create_table(spark, table):
    assert append_evolving(spark.range(0), table) == 0
    assert not Path(table.path).exists()


def test_create_if_absent_creates_empty_table_and_preserves_existing_table(
    spark, table
):
    create_if_absent(table, spark.range(0).schema)
    assert (
        table_scan(table).dtypes == [("id", "bigint")] and table_scan(table).isEmpty()
    )
    append_evolving(spark.range(1), table)
    create_if_absent(table, spark.range(0).toDF("other").schema)
    assert to_multiset(table_scan(table)) == {(0,): 1}


def test_type_conflict_is_rejected_before_writing(spark, table):
    append_evolving(create_local_dataframe(spark, [(1,)], "a int"), table)
    for write in (append_evolving, overwrite_evolving):
        with pytest.raises(SchemaConflictError, match="stored as int"):
            write(create_local_dataframe(spark, [("one",)], "a string"), table)
    assert to_multiset(table_scan(table)) == {(1,): 1}
    assert table.unused_folders() == []


def test_overwrite_keeps_dropped_columns_as_nulls(spark, table):
    overwrite_evolving(
        create_local_dataframe(spark, [(1, "x")], "a int, b string"), table
    )
    snapshot_df = table_scan(table)
    for _ in range(2):
        overwrite_evolving(
            create_local_dataframe(spark, [(2, 0.5)], "a int, c double"), table
        )
        assert table_scan(table).dtypes == [
            ("a", "int"),
            ("b", "string"),
            ("c", "double"),
        ]
        assert to_multiset(table_scan(table)) == {(2, None, 0.5): 1}
    assert to_multiset(snapshot_df) == {(1, "x"): 1}
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("write", [append_evolving, overwrite_evolving])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    append_evolving(spark.range(1), table)
    with pytest.raises(Exception, match="simulated crash"):
        write(
            inject_task_failure(spark.range(0, 100, numPartitions=4), "id", 99), table
        )
    assert to_multiset(table_scan(table)) == {(0,): 1}


def test_second_concurrent_writer_fails_to_commit(spark, table):
    first_write, second_write = (
        stage_overwrite(spark.range(size), table) for size in (1, 2)
    )
    first_write.publish()
    with pytest.raises(FileExistsError):
        second_write.publish()
    assert table_scan(table).count() == 1


def test_current_returns_latest_version(spark, table):
    schema = spark.range(0).schema
    for version in range(1, 21):
        table.publish(table.current().successor(schema, {}))
        assert table.current().number == version


def test_copied_lake_reads_its_own_files(spark, lake, table, tmp_path):
    append_evolving(spark.range(1), table)
    shutil.copytree(lake.root, tmp_path / "copy")
    copied_df = table_scan(Lake(spark, str(tmp_path / "copy")).bronze("things"))
    assert copied_df.count() == 1 and all(
        "/copy/" in file for file in copied_df.inputFiles()
    )


def test_external_files_are_read_in_place_and_not_modified(spark, table, tmp_path):
    export_path = str(tmp_path / "export")
    spark.range(3).write.parquet(export_path)
    adopt_parquet(export_path, table)
    append_evolving(spark.range(3, 5), table)
    assert table_scan(table).count() == 5
    overwrite_evolving(spark.range(1), table)
    assert (
        spark.read.parquet(export_path).count() == 3
        and export_path not in table.unused_folders()
    )


def test_merge_rewrites_only_affected_partitions_and_skips_replayed_batch(spark, table):
    merge_into(
        make_counts_table(spark, ("mon 10:00", 1, 1), ("tue", 2, 1)),
        table,
        F.col("day"),
        add_up,
        Batch(0),
    )
    unaffected_dirs = table.current().folders(["tue"])
    for _ in range(2):
        merge_into(
            make_counts_table(spark, ("mon 10:00", 1, 5), ("wed", 3, 1)),
            table,
            F.col("day"),
            add_up,
            Batch(1),
        )
    assert collect_by_key(table_scan(table), "key", "n") == {1: 6, 2: 1, 3: 1}
    assert table.current().folders(["tue"]) == unaffected_dirs


def test_failed_merge_can_be_retried(spark, table):
    merge_into(
        make_counts_table(spark, ("mon", 1, 1)), table, F.col("day"), add_up, Batch(0)
    )
    updates_df = make_counts_table(spark, ("mon", 1, 1))
    with pytest.raises(Exception, match="simulated crash"):
        merge_into(
            updates_df,
            table,
            F.col("day"),
            lambda rows: inject_task_failure(add_up(rows), "n", 2),
            Batch(1),
        )
    assert collect_by_key(table_scan(table), "key", "n") == {1: 1}
    merge_into(updates_df, table, F.col("day"), add_up, Batch(1))
    assert collect_by_key(table_scan(table), "key", "n") == {1: 2}


def test_append_unseen_uses_null_safe_equality(spark, table):
    append_unseen(
        make_counts_table(spark, ("mon", None, 1), ("mon", None, 1)),
        table,
        F.col("day"),
    )
    append_unseen(
        make_counts_table(spark, ("mon", None, 1), ("mon", 1, None), ("tue", None, 1)),
        table,
        F.col("day"),
    )
    assert to_multiset(table_scan(table)) == {
        ("mon", None, 1): 1,
        ("mon", 1, None): 1,
        ("tue", None, 1): 1,
    }


def test_append_to_new_partitions_uses_one_shuffle(spark, table, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    rows = [("mon", 1, 1), ("tue", 2, None)]
    append_unseen(make_counts_table(spark, *rows, *rows), table, F.col("day"))
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert to_multiset(table_scan(table)) == dict.fromkeys(rows, 1)


@pytest.mark.usefixtures("large_scale")
def test_removes_duplicates_when_large_partition_is_split_across_tasks(spark, table):
    schema = "day string, key int, n float"
    rows = [("mon", key, 0.0) for key in range(200)] + [("tue", None, None)]
    duplicates = [("mon", key, -0.0) for key in range(200)] + [rows[0], rows[-1]] * 300
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        for batch in (rows[:50], rows + duplicates):
            append_unseen(
                create_local_dataframe(spark, batch, schema), table, F.col("day")
            )
    assert to_multiset(table_scan(table)) == dict.fromkeys(rows, 1)
    assert max(to_multiset(table_scan(table).select(F.input_file_name())).values()) < 50


def test_partitioned_writes_allow_new_columns_but_reject_type_changes(spark, table):
    append_unseen(
        make_counts_table(spark, ("mon", 1, None)).drop("n"), table, F.col("day")
    )
    evolved_df = make_counts_table(spark, ("mon", 1, None), ("mon", 1, 5))
    append_unseen(evolved_df, table, F.col("day"))
    assert to_multiset(table_scan(table)) == to_multiset(evolved_df)
    with pytest.raises(SchemaConflictError):
        merge_into(
            evolved_df.withColumn("key", F.col("key").cast("smallint")),
            table,
            F.col("day"),
            add_up,
        )


def test_compaction_preserves_rows_and_committed_batch_ids(spark, table):
    for batch_id in range(3):
        append_batch(spark.range(batch_id, batch_id + 1), table, Batch(batch_id))
    compact(table, max_folders=2)
    append_batch(spark.range(2, 3), table, Batch(2))
    assert to_multiset(table_scan(table)) == {(0,): 1, (1,): 1, (2,): 1}
    assert len(table.current().folders()) == 1 and len(table.unused_folders()) == 3


def test_compaction_skips_unfragmented_partitions(spark, table):
    rows = [("mon", 1, 1), ("tue", 2, 1), ("mon", 3, 1)]
    append_unseen(make_counts_table(spark, *rows[:2]), table, F.col("day"))
    append_unseen(make_counts_table(spark, *rows), table, F.col("day"))
    unaffected_dirs = table.current().folders(["tue"])
    compact(table, max_folders=1)
    append_unseen(make_counts_table(spark, *rows), table, F.col("day"))
    assert to_multiset(table_scan(table)) == dict.fromkeys(rows, 1)
    assert (
        len(table.current().folders(["mon"])) == 1
        and table.current().folders(["tue"]) == unaffected_dirs
    )


def test_batches_are_applied_once_in_any_order_and_other_streams_are_rejected(
    spark, table
):
    for batch_id in (1, 3, 2, 3, 1):
        append_batch(
            spark.range(batch_id, batch_id + 1), table, Batch(batch_id, "first")
        )
    assert to_multiset(table_scan(table)) == {(1,): 1, (2,): 1, (3,): 1}
    assert table.current().batches == [[1, 3]]
    with pytest.raises(ValueError, match="fed by the stream first"):
        append_batch(spark.range(1), table, Batch(1, "second"))


def test_compaction_skips_large_files_and_expire_deletes_replaced_files(spark, table):
    append_evolving(
        spark.range(0, 9000, numPartitions=2)
        .filter("id < 4501")
        .selectExpr("xxhash64(id) AS id"),
        table,
    )
    append_evolving(spark.range(0, 1, numPartitions=1), table)
    rows = to_multiset(table_scan(table))
    file_sizes = table.files(table.current().folders())
    compact(table, max_folders=0, target_bytes=20_000)
    assert max(file_sizes, key=file_sizes.get) in table.current().folders()
    assert file_counts(table) == (2, 2)
    assert expire(table) == [] and file_counts(table) == (2, 0)
    assert to_multiset(table_scan(table)) == rows


def test_expire_reports_but_keeps_orphan_directories_from_other_runs(spark, table):
    overwrite_evolving(spark.range(1), table)
    orphan_dir = Path(table.path, "write-earlier")
    orphan_dir.mkdir()
    assert expire(table) == [str(orphan_dir)] and orphan_dir.exists()


def test_small_batches_do_not_rewrite_large_state(spark, table):
    state_df = spark.range(50_000).select(
        F.lit("mon").alias("day"), F.hash("id").alias("key"), F.col("id").alias("n")
    )
    accumulate(state_df, table, add_up, Batch(0))
    (base_dir,) = table.current().folders()
    for batch_id in range(1, MAX_FOLDERS + 2):
        accumulate(
            make_counts_table(spark, *[("tue", key, 1) for key in range(10)]),
            table,
            add_up,
            Batch(batch_id),
        )
    first_dir, *delta_dirs = table.current().folders()
    assert (
        first_dir == base_dir
        and table.read_folders(table.current(), delta_dirs).count() == 10
    )
    assert to_multiset(add_up(table_scan(table)).filter("day = 'tue'"), "n") == {
        (MAX_FOLDERS + 1,): 10
    }


def test_export_writes_full_schema_to_every_file_and_preserves_unmanaged_files(
    spark, table, tmp_path
):
    target = tmp_path / "export"
    create_if_absent(table, spark.range(0).schema)
    export_parquet(table, str(target))
    assert pq.read_table(target).to_pydict() == {"id": []}
    append_evolving(spark.range(1), table)
    append_evolving(spark.range(1).toDF("other"), table)
    export_parquet(table, str(target))
    assert {tuple(pq.read_schema(file).names) for file in target.glob("*.parquet")} == {
        ("id", "other")
    }
    assert pq.read_table(target).num_rows == 2 and (target / "_SUCCESS").exists()

    spark.range(5).write.parquet(str(tmp_path / "foreign"))
    with pytest.raises(FileExistsError):
        export_parquet(table, str(tmp_path / "foreign"))
    assert pq.read_table(tmp_path / "foreign").num_rows == 5


def test_workspace_deletes_temp_tables_and_restores_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with Workspace(spark) as workspace:
        file = Path(
            workspace.save(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists()
    assert (
        not file.exists() and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value
    )


def test_rejects_writes_that_would_corrupt_partitions(spark, lake, table):
    df = make_counts_table(spark, ("mon", 1, 1))
    with pytest.raises(SparkRuntimeException, match="needs a partition"):
        merge_into(make_counts_table(spark, (None, 1, 1)), table, F.col("day"), add_up)
    merge_into(df, table, F.col("day"), add_up)
    with pytest.raises(ValueError, match="appended"):
        append_evolving(df, table)
    append_evolving(df, lake.bronze("plain"))
    with pytest.raises(ValueError, match="without partitions"):
        merge_into(df, lake.bronze("plain"), F.col("day"), add_up)


def test_scratch_directory_is_under_shared_directory(spark):
    assert scratch_folder(spark).startswith(shared_folder(spark))


def test_local_mode_defaults_to_temp_checkpoint_directory():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert [shared_folder(session), shared_folder(session)] == checkpoint_dirs * 2
    assert Path(checkpoint_dirs[0]).is_dir()


def test_cluster_requires_configured_checkpoint_directory():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
