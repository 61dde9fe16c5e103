"""Skew-aware joins and running aggregates match their standard equivalents and keep partitions balanced."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake import session
from shoplake.functions.times import timestamp_ntz_literal
from shoplake.operators.ordered import (
    RunningAggregate,
    as_of_join,
    hot_key_slices,
    time_slices,
    with_running_aggregates,
)
from shoplake.operators.ranking import top_k, top_k_per_group, with_cumulative_sums
from shoplake.operators.skew import find_hot_keys, skew_join
from shoplake.operators.versions import current_rows
from shoplake.session import create_local_dataframe
from tests.support import (
    at,
    to_multiset,
    collect_by_key,
    make_raw_table,
    get_physical_plan,
    setting,
)


def compute_largest_partition_fraction(df):
    partition_ids = df.select(F.spark_partition_id().alias("task"))
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        sizes = collect_by_key(
            partition_ids.groupBy("task").count(), "task", "count"
        ).values()
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 997)
    return spark.range(0, 120_000, numPartitions=4).select("id", key.alias("key"))


def test_find_hot_keys_matches_only_frequent_keys(spark, skewed):
    assert set(to_multiset(skewed.filter(find_hot_keys(skewed, "key")), "key")) == {
        (0,),
        (None,),
    }
    assert find_hot_keys(skewed, "id") is None
    assert find_hot_keys(skewed.limit(0), "key") is None


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, how):
    lookup_df = create_local_dataframe(
        spark, [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key int, name string"
    )
    assert to_multiset(skew_join(skewed, lookup_df, "key", how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("large_scale")
def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).select(F.col("id").alias("key"))
    assert (
        compute_largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
    )
    assert (
        compute_largest_partition_fraction(skew_join(skewed, lookup_df, "key", "left"))
        < 0.22
    )


def test_skew_join_broadcasts_small_table_without_salting(spark, skewed):
    plan = get_physical_plan(
        skew_join(skewed, create_local_dataframe(spark, [(0,)], "key bigint"), "key")
    )
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, "key", "full")


@pytest.mark.parametrize("sliced_keys", [None, [0], [0, 1, 2]])
def test_running_aggregates_match_brute_force_regardless_of_slicing(spark, sliced_keys):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([0, 1, 2, None]),
            rng.randrange(40),
            rng.choice([None, *range(9)]),
        )
        for n in range(200)
    ]
    slices = sliced_keys and F.when(
        F.col("key").isin(sliced_keys), F.floor(F.col("time") / 7)
    )
    df = create_local_dataframe(spark, rows, "n int, key int, time int, value int")
    inclusive_df = with_running_aggregates(
        df,
        "key",
        "time",
        slices,
        total=RunningAggregate(F.sum, F.col("value")),
        lowest_ahead=RunningAggregate(F.min, F.col("value"), backward=True),
    )
    exclusive_df = with_running_aggregates(
        df,
        "key",
        ["time", "n"],
        slices,
        before=RunningAggregate(F.sum, F.lit(1), exclusive=True),
    )

    def compute_expected(key, time):
        non_null = [
            (t, value) for _, k, t, value in rows if k == key and value is not None
        ]
        preceding = [value for t, value in non_null if t <= time]
        following = [value for t, value in non_null if t >= time]
        return sum(preceding) if preceding else None, min(following, default=None)

    assert collect_by_key(inclusive_df, "n", "total", "lowest_ahead") == {
        n: compute_expected(key, time) for n, key, time, _ in rows
    }
    assert collect_by_key(exclusive_df, "n", "before") == {
        n: sum(k == key and (t, m) < (time, n) for m, k, t, _ in rows) or None
        for n, key, time, _ in rows
    }


def test_running_aggregate_distributes_hot_key_across_partitions(skewed):
    slices = hot_key_slices(skewed, "key", F.floor(F.col("id") / 100))
    numbered_df = with_running_aggregates(
        skewed, "key", "id", slices, n=RunningAggregate(F.sum, F.lit(1))
    )
    assert compute_largest_partition_fraction(numbered_df.filter(F.col("n") > 0)) < 0.2


@pytest.mark.parametrize("seconds_apart", ["100", "0.01"])
def test_time_slices_distribute_hot_key_for_long_and_short_time_ranges(
    skewed, seconds_apart
):
    offset = F.make_dt_interval(secs=F.col("id") * Decimal(seconds_apart))
    events = skewed.withColumn("timestamp", timestamp_ntz_literal(at()) + offset)
    numbered_df = with_running_aggregates(
        events,
        "key",
        "timestamp",
        time_slices(events, "key"),
        n=RunningAggregate(F.sum, F.lit(1)),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("timestamp"))
    assert collect_by_key(numbered_df, "id", "n") == collect_by_key(
        events.withColumn("n", row_number), "id", "n"
    )
    assert compute_largest_partition_fraction(numbered_df.filter(F.col("n") > 0)) < 0.2


@pytest.mark.parametrize("is_sliced", [False, True])
def test_distinct_running_aggregate_counts_duplicates_once(spark, is_sliced):
    df = create_local_dataframe(
        spark,
        [(key, time) for key in (0, 1) for time in (1, 1, 1, 25, 25)],
        "key int, time int",
    )
    slices = (
        F.when(F.col("key") == 0, F.floor(F.col("time") / 10)) if is_sliced else None
    )
    numbered_df = with_running_aggregates(
        df, "key", "time", slices, distinct=True, n=RunningAggregate(F.sum, F.lit(1))
    )
    expected = {
        (key, *values): 1 for key in (0, 1) for values in [(1, 3, 1), (25, 2, 2)]
    }
    assert to_multiset(numbered_df, "key", "time", "copies", "n") == expected


def test_deduplication_and_bidirectional_aggregates_share_one_shuffle_without_slices(
    skewed,
):
    aggregates = {
        "ahead": RunningAggregate(F.min, F.col("id"), backward=True),
        "behind": RunningAggregate(F.max, F.col("id")),
    }
    assert (
        get_physical_plan(
            with_running_aggregates(
                skewed, "key", "id", None, distinct=True, **aggregates
            )
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("is_sliced", [False, True])
def test_running_aggregate_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, is_sliced
):
    monkeypatch.setattr(session, "SORT_TASK_BYTES", 4096, raising=False)
    slices = F.when(F.col("key") == 0, F.col("id")) if is_sliced else None

    def compute_max_partition_size(num_rows):
        spark.range(num_rows, numPartitions=1).write.parquet(
            path := str(tmp_path / str(num_rows))
        )
        df = spark.read.parquet(path).withColumn("key", F.floor(F.col("id") / 2))
        numbered_df = with_running_aggregates(
            df, "key", "id", slices, distinct=True, n=RunningAggregate(F.sum, F.lit(1))
        )
        partition_ids = numbered_df.filter(F.col("n") == 2).select(
            F.spark_partition_id().alias("task")
        )
        sizes = collect_by_key(
            partition_ids.groupBy("task").count(), "task", "count"
        ).values()
        assert sum(sizes) == num_rows / 2
        return max(sizes)

    assert compute_max_partition_size(60_000) < 1.5 * compute_max_partition_size(15_000)


def test_estimate_sort_tasks_uses_only_known_source_sizes(spark):
    ids = spark.range(20 * session.SORT_TASK_BYTES // 8)
    no_stats_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    assert (
        session.estimate_sort_tasks(ids)
        == session.estimate_sort_tasks(ids.union(no_stats_df))
        == 20
    )
    assert session.estimate_sort_tasks(ids.join(ids, "id")) == 40
    assert (
        session.estimate_sort_tasks(spark.range(10)) is None
        and session.estimate_sort_tasks(no_stats_df) is None
    )


def test_cumulative_sums_accumulate_across_range_partitions(spark):
    df = spark.range(5000).withColumn("tie", F.col("id") % 3)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        amount = F.col("id").cast("decimal(10,0)") * Decimal("0.01")
        ranked_df, totals = with_cumulative_sums(
            df, [F.desc("tie"), "id"], place=F.lit(1), amount=amount
        )
    sorted_ids = sorted(range(5000), key=lambda n: (-(n % 3), n))
    expected = enumerate(accumulate(Decimal(n) / 100 for n in sorted_ids), start=1)
    assert collect_by_key(ranked_df, "id", "place", "amount") == dict(
        zip(sorted_ids, expected, strict=True)
    )
    assert totals == {"place": 5000, "amount": Decimal(sum(sorted_ids)) / 100}


def test_as_of_join_matches_latest_record_at_or_before_timestamp(spark):
    left_df = create_local_dataframe(
        spark, [(1, 4), (1, 5), (1, 29), (1, 30), (2, 99)], "key int, time int"
    )
    right_df = create_local_dataframe(
        spark,
        [(1, 5, "a"), (1, 5, "b"), (1, 30, None), (3, 0, "c")],
        "key int, time int, v string",
    )
    joined_df = as_of_join(
        left_df, right_df, "key", "time", F.floor(F.col("time") / 10)
    )
    assert collect_by_key(joined_df, "time", "as_of") == {
        4: None,
        5: (5, "b"),
        29: (5, "b"),
        30: (30, None),
        99: None,
    }


def test_current_rows_returns_latest_version_and_preserves_nulls(spark):
    versions = [
        {
            "order_id": 1,
            "order_status": "late and old",
            "updated_at": at(hours=1),
            "arrived_at": at(days=9),
        },
        {"order_id": 1, "order_status": None, "updated_at": at(hours=2)},
        {"order_id": 2, "order_status": "undated", "arrived_at": at(days=9)},
        {
            "order_id": 2,
            "order_status": "tied",
            "updated_at": at(hours=1),
            "arrived_at": at(days=1),
        },
        *[
            {
                "order_id": 2,
                "order_status": "arrived last",
                "updated_at": at(hours=1),
                "arrived_at": at(days=2),
            }
        ]
        * 2,
        {"order_id": None, "order_status": "draft"},
    ]
    current_df = current_rows(
        make_raw_table(spark, "shop_orders", versions), "order_id"
    )
    assert collect_by_key(current_df, "order_id", "order_status") == {
        1: None,
        2: "arrived last",
    }


def test_top_k_applies_limit_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_k(skewed, 3, [F.desc("key"), "id"])
    )
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_group(skewed, "key", 3, ["id"])
    )
