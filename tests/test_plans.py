"""Tests for the source-to-gold pipeline jobs, including table state after a failed step."""

import time
from datetime import date
from decimal import Decimal

import pytest

from shoplake.operators.cleaning import PRODUCT_CLEANING, CleaningSpec
from shoplake.plans import gold
from shoplake.plans.refresh import refresh_daily_conversion, upsert_orders
from shoplake.plans.silver import SilverRule, RebuildStatus, build_silver
from shoplake.session import run_until_failure
from shoplake.sources.csv_files import csv_export
from shoplake.sources.lake import (
    append_evolving,
    optional_table_scan,
    overwrite_evolving,
    table_scan,
)
from shoplake.sources.raw import read_table
from shoplake.sources.table import Table
from tests.support import at, to_multiset, collect_by_key, make_raw_table


def make_product_updates(spark, **timestamps):
    return make_raw_table(
        spark,
        "products",
        [{"product_name": name, "updated_at": ts} for name, ts in timestamps.items()],
    )


@pytest.fixture
def product_lake(spark, lake):
    rows = [
        {
            "product_id": 1,
            "base_price": "ask us",
            "weight": "1 kg",
            "updated_at": at(days=1),
        },
        {"product_id": 1, "base_price": " 5 ", "updated_at": at(days=2)},
        {"product_id": None, "base_price": "draft"},
    ]
    append_evolving(make_raw_table(spark, "products", rows), lake.bronze("products"))
    return lake


def test_silver_reports_data_quality_metrics_and_skips_missing_tables(product_lake):
    rebuilds = {
        rebuild.table_name: rebuild[1:] for rebuild in build_silver(product_lake)
    }
    assert rebuilds.pop("products") == (RebuildStatus.REBUILT, 3, 2, 2)
    assert set(rebuilds.values()) == {(RebuildStatus.SKIPPED, 0, 0, 0)}
    assert optional_table_scan(product_lake.silver("shop_orders")) is None


def test_silver_deduplicates_to_latest_version_and_preserves_existing_columns(
    spark, product_lake
):
    overwrite_evolving(spark.range(1).toDF("retired"), product_lake.silver("products"))
    build_silver(
        product_lake,
        {"products": SilverRule(PRODUCT_CLEANING, latest_by=("product_id",))},
    )
    assert to_multiset(
        table_scan(product_lake.silver("products")), "base_price", "retired"
    ) == {(Decimal(5), None): 1}


def test_clustering_failure_is_reported_without_data_loss(product_lake, caplog):
    (rebuild,) = build_silver(
        product_lake,
        {"products": SilverRule(cluster_by=("product_id", "no_such_column"))},
    )
    assert (
        rebuild.status is RebuildStatus.UNCLUSTERED and "no_such_column" in caplog.text
    )
    assert table_scan(product_lake.silver("products")).count() == 3


def test_no_silver_table_is_replaced_if_one_fails(spark, product_lake):
    append_evolving(spark.range(1), product_lake.bronze("other"))
    invalid_rule = SilverRule(CleaningSpec(required=("no_such_column",)))
    with pytest.raises(Exception, match="no_such_column"):
        build_silver(product_lake, {"products": SilverRule(), "other": invalid_rule})
    assert optional_table_scan(product_lake.silver("products")) is None


def test_report_failure_skips_remaining_reports(spark, lake):
    overwrite_evolving(
        make_raw_table(spark, "clickstream", []), lake.silver("clickstream")
    )
    overwrite_evolving(
        make_raw_table(spark, "products", []).drop("cost_price"),
        lake.silver("products"),
    )
    completed_reports = []
    with pytest.raises(Exception, match="cost_price"):
        gold.run_reports(lake, lambda name, _: completed_reports.append(name))
    assert completed_reports == ["conversion", "segments"]
    assert optional_table_scan(lake.gold("attribution")) is None


def test_customer_segments_are_published_once_silver_has_orders(spark, lake):
    for name in ("clickstream", "products"):
        overwrite_evolving(
            make_raw_table(spark, name, [{"product_id": 1}]), lake.silver(name)
        )
    assert list(gold.publish_gold_tables(lake)) == ["conversion_rate"]
    overwrite_evolving(
        make_raw_table(spark, "shop_orders", [{"order_id": 1, "order_date": at()}]),
        lake.silver("shop_orders"),
    )
    gold.publish_gold_tables(lake, as_of=date(2026, 3, 4))
    assert to_multiset(table_scan(lake.gold("conversion_rate"))) == {
        (None, 0, 0, None): 1
    }
    assert to_multiset(table_scan(lake.gold("rfm_segmentation"))) == {
        (None, 2, 1, None, "Standard"): 1
    }


def test_upserts_are_independent_of_batch_order(spark, lake):
    def make_order_version(order_id, status, day):
        return {
            "order_id": order_id,
            "order_status": status,
            "updated_at": day and at(days=day),
            "arrived_at": at(days=9),
        }

    batches = [
        [make_order_version(1, "placed", 1), make_order_version(10**12, "placed", 1)],
        [make_order_version(1, "cancelled", 2)],
        [make_order_version(1, "undated", None)],
    ]
    for name, ordered_batches in {
        "forward": batches,
        "backward": batches[::-1],
    }.items():
        for batch in ordered_batches:
            upsert_orders(
                make_raw_table(spark, "shop_orders", batch), lake.silver(name)
            )
        assert collect_by_key(
            table_scan(lake.silver(name)), "order_id", "order_status"
        ) == {1: "cancelled", 10**12: "placed"}


def test_refresh_merges_late_events_without_rewriting_other_partitions(spark, lake):
    def make_events(*days_and_actions):
        rows = [
            {"user_id": 1, "product_id": 1, "timestamp": at(days=d), "action": a}
            for d, a in days_and_actions
        ]
        return make_raw_table(spark, "clickstream", rows)

    table = lake.gold("daily")
    refresh_daily_conversion(make_events((0, "view"), (1, "view")), table, 1)
    unaffected_dirs = table.current().folders(["2026-03-03"])
    for _ in range(2):
        refresh_daily_conversion(
            make_events((0, "purchase"), (1, "wishlist")), table, 2
        )
    assert to_multiset(table_scan(table)) == {
        (date(2026, 3, 2), 1, 1, 1, 2): 1,
        (date(2026, 3, 3), 1, 1, 0, 1): 1,
    }
    assert (
        unaffected_dirs and table.current().folders(["2026-03-03"]) == unaffected_dirs
    )


def test_refresh_batches_are_applied_once_in_any_order(spark, lake):
    events = make_raw_table(
        spark,
        "clickstream",
        [{"user_id": 1, "product_id": 1, "timestamp": at(), "action": "view"}],
    )
    for batch_id in (1, 3, 2, 3):
        refresh_daily_conversion(events, lake.gold("daily"), batch_id)
    assert to_multiset(table_scan(lake.gold("daily")), "views", "last_batch") == {
        (3, 3): 1
    }


def test_silver_publish_is_atomic_across_tables(spark, lake, monkeypatch):
    rules = {"first": SilverRule(), "second": SilverRule()}

    def fail_on_second_table(table, *args, original_publish=Table.publish):
        if table.path.endswith("silver/second"):
            raise OSError("simulated crash")
        original_publish(table, *args)

    def get_row_counts():
        return [
            df and df.count()
            for df in (optional_table_scan(lake.silver(name)) for name in rules)
        ]

    for count_before, count_after in (None, 1), (1, 2):
        for name in rules:
            append_evolving(spark.range(1), lake.bronze(name))
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="simulated crash"
        ):
            patch.setattr(Table, "publish", fail_on_second_table)
            build_silver(lake, rules)
        assert get_row_counts() == [count_before, count_before]
        build_silver(lake, rules)
        assert get_row_counts() == [count_after, count_after]


def test_job_failure_cancels_subsequent_jobs(spark):
    def run_job(name):
        if name == "broken":
            raise ValueError("simulated crash")
        return (
            name == "quick"
            or spark.sql(
                "SELECT reflect('java.lang.Thread', 'sleep', 90000L)"
            ).collect()
        )

    start_time = time.monotonic()
    results = run_until_failure(spark, run_job, ["quick", "broken", "slow"])
    assert next(results) is True and time.monotonic() - start_time < 60
    with pytest.raises(ValueError, match="simulated crash"):
        next(results)
