"""Tests for streaming jobs, restarted from their checkpoints for every batch. Malformed lines are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.schemas import EVENT_FIELDS
from shoplake.sources.lake import append_evolving, table_scan
from shoplake.sources.table import SchemaConflictError, Table
from shoplake.streaming import carts, counts, routing, sessions, stock, users
from shoplake.streaming.ingest import (
    csv_stream_scan,
    stream_append,
    stream_append_evolving,
)
from shoplake.streaming.runner import bounded_stream_run
from tests.support import (
    at,
    at_minute,
    to_multiset,
    inject_task_failure,
    collect_by_key,
    make_raw_table,
    setting,
)

CSV_HEADER = ",".join(EVENT_FIELDS)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "input").mkdir()
    return tmp_path / "input"


@pytest.fixture
def table(lake):
    return lake.bronze("events")


@pytest.fixture
def feed(spark, inbox, monkeypatch):
    """Run a job on each batch. By default, fail the last batch just after the first table is published and replay it."""

    def publish_and_crash(table, version, publish=Table.publish):
        publish(table, version)
        raise OSError("simulated crash")

    def run_batches(job, *batches, table_name="clickstream", simulate_crash=True):
        for batch in batches:
            batch_df = make_raw_table(spark, table_name, batch)
            batch_df.coalesce(1).write.parquet(str(inbox), mode="append")
            stream = spark.readStream.schema(batch_df.schema).parquet(str(inbox))
            if simulate_crash and batch is batches[-1]:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="simulated crash"
                ):
                    patch.setattr(Table, "publish", publish_and_crash)
                    bounded_stream_run(job(stream))
            bounded_stream_run(job(stream))

    return run_batches


def write_landing_file(directory, filename, *lines):
    (directory / filename).write_text("\n".join([CSV_HEADER, *lines]) + "\n")


def make_event(minute, action="view", **fields):
    return {
        "user_id": 1,
        "product_id": 1,
        "timestamp": at_minute(minute),
        "action": action,
    } | fields


def test_csv_fields_are_parsed_by_position_and_malformed_fields_become_null(
    spark, inbox, table
):
    lines = [
        '2026-03-02T00:00:00,x,3," view, ",,,,,Skimmo,Nuvo',
        "",
        "   ",
        CSV_HEADER,
        ",2.0,+4" + "," * 30,
    ]
    (inbox / "a.csv").write_text(
        "\r\n".join([CSV_HEADER.replace("os,browser", "browser,os"), *lines])
    )
    write_landing_file(inbox, "only_header.csv")
    bounded_stream_run(stream_append(csv_stream_scan(spark, str(inbox)), table))
    assert to_multiset(
        table_scan(table), "timestamp", "user_id", "product_id", "action", "os"
    ) == {
        (at(), None, 3, " view, ", "Skimmo"): 1,
        (None, None, None, "action", "os"): 1,
        (None, None, 4, None, None): 1,
    }


def test_csv_scan_skips_only_first_line_and_space_only_lines(spark, inbox, table):
    (inbox / "blank_start.csv").write_text("\n,1\n,2\n")
    (inbox / "tabs.csv").write_text("\t\n\t\n \n,3\n")
    write_landing_file(inbox, "large.csv", *[",4"] * 3000)
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "2000"),
        setting(spark, "spark.sql.files.openCostInBytes", "1"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"),
    ):
        stream = csv_stream_scan(spark, str(inbox)).withColumn(
            "task", F.spark_partition_id()
        )
        bounded_stream_run(
            stream_append(stream.filter("user_id IS DISTINCT FROM 2"), table)
        )
    assert to_multiset(table_scan(table), "user_id") == {
        (1,): 1,
        (None,): 1,
        (3,): 1,
        (4,): 3000,
    }
    assert len(to_multiset(table_scan(table), "task")) > 3


def test_files_are_ingested_exactly_once_regardless_of_age(spark, inbox, table):
    def ingest():
        bounded_stream_run(
            stream_append(csv_stream_scan(spark, str(inbox), files_per_batch=1), table)
        )
        return to_multiset(table_scan(table), "user_id")

    assert ingest() == {}
    write_landing_file(inbox, "a.csv", ",1", ",1")
    write_landing_file(inbox, "b.csv", ",2")
    assert ingest() == ingest() == {(1,): 2, (2,): 1}
    write_landing_file(inbox, "restored.csv", ",3")
    os.utime(inbox / "restored.csv", (1e9, 1e9))
    assert ingest() == {(1,): 2, (2,): 1, (3,): 1}


def test_uncommitted_batch_is_not_visible_to_readers(spark, inbox, table):
    for user_id in range(20):
        write_landing_file(inbox, f"{user_id}.csv", *[f",{user_id}"] * (40 - user_id))
    stream = csv_stream_scan(spark, str(inbox))
    with pytest.raises(Exception, match="simulated crash"):
        bounded_stream_run(
            stream_append(inject_task_failure(stream, "user_id", 19), table)
        )
    assert table_scan(table).count() == 0
    bounded_stream_run(stream_append(stream, table))
    assert to_multiset(table_scan(table), "user_id") == {
        (user_id,): 40 - user_id for user_id in range(20)
    }


def test_bounded_run_stops_query_and_raises_on_timeout(spark, inbox, table):
    write_landing_file(inbox, "a.csv", ",1")
    stream = csv_stream_scan(spark, str(inbox))
    stalled_stream = stream.filter(
        F.expr("reflect('java.lang.Thread', 'sleep', 60000L * user_id)").isNotNull()
    )
    with pytest.raises(TimeoutError):
        bounded_stream_run(stream_append(stalled_stream, table), timeout=1)
    assert spark.streams.active == []
    bounded_stream_run(stream_append(stream, table))
    assert to_multiset(table_scan(table), "user_id") == {(1,): 1}


def test_adding_columns_on_restart_requires_schema_evolution(spark, inbox, table):
    write_landing_file(inbox, "old.csv", ",1,10")
    initial_fields = dict(list(EVENT_FIELDS.items())[:2])
    bounded_stream_run(
        stream_append(csv_stream_scan(spark, str(inbox), initial_fields), table)
    )
    write_landing_file(inbox, "new.csv", ",2,20")
    with pytest.raises(SchemaConflictError):
        stream_append(csv_stream_scan(spark, str(inbox)), table)
    bounded_stream_run(
        stream_append_evolving(csv_stream_scan(spark, str(inbox)), table)
    )
    assert to_multiset(table_scan(table), "user_id", "product_id") == {
        (1, None): 1,
        (2, 20): 1,
    }


def test_table_rejects_mixed_streaming_and_batch_writes(spark, inbox, lake, table):
    stream = csv_stream_scan(spark, str(inbox))
    batch_df = spark.range(1)
    stream_append(stream, table)
    with pytest.raises(ValueError, match="stream"):
        append_evolving(batch_df, table)
    append_evolving(batch_df, lake.bronze("batches"))
    with pytest.raises(ValueError, match="batch jobs"):
        stream_append_evolving(stream, lake.bronze("batches"))


def test_hourly_conversion_includes_events_arriving_months_late(spark, feed, table):
    versions = [
        {"product_id": 1, "category_id": 5},
        {"product_id": 1, "category_id": None, "updated_at": at()},
    ]
    feed(
        lambda stream: counts.track_category_conversion(
            stream, make_raw_table(spark, "products", versions), table
        ),
        [
            make_event(0),
            make_event(59),
            make_event(1, product_id=2),
            make_event(60 * 24 * 90),
        ],
        [make_event(30, "purchase"), make_event(60, "purchase")],
    )
    assert set(to_multiset(table_scan(table))) == {
        (at(), None, 2, 1, 50.0),
        (at(hours=1), None, 0, 1, None),
        (at(days=90), None, 1, 0, 0.0),
    }


def test_trending_products_counts_each_view_in_four_sliding_windows(feed, table):
    feed(
        lambda stream: counts.track_product_views(stream, table),
        [make_event(359)],
        [make_event(360, product_id=2)] * 2,
    )
    top_products = collect_by_key(
        counts.trending_products(table_scan(table), k=1),
        "period_start",
        "product_id",
        "views",
    )
    assert top_products == {at(hours=-18): (1, 1)} | {
        at(hours=hour): (2, 2) for hour in (-12, -6, 0, 6)
    }


def test_late_event_merges_sessions_across_day_boundary(feed, table):
    feed(
        lambda stream: sessions.track_sessions(stream, table),
        [
            make_event(-40),
            make_event(20, "purchase"),
            make_event(50.01, None),
            make_event(None),
        ],
        [make_event(-10), make_event(-10)],
    )
    assert to_multiset(sessions.user_sessions(table_scan(table))) == {
        (1, at(minutes=-40), at(minutes=20), 4, 1): 1,
        (1, at(minutes=50.01), at(minutes=50.01), 1, 0): 1,
    }


def test_late_arriving_earlier_event_updates_first_touch(feed, table):
    feed(
        lambda stream: users.track_touches(stream, table),
        [make_event(5, channel_id=3), make_event(5, channel_id=4), make_event(9)],
        [make_event(None, channel_id=7), make_event(1, channel_id=2)],
    )
    assert to_multiset(users.user_touches(table_scan(table))) == {
        (1, 7, None, 4, at(minutes=5), 4): 1
    }


def test_vip_alert_is_emitted_once_on_fourth_purchase(feed, lake):
    def make_purchases(day, count, user_id=1):
        return [
            make_event(
                None,
                "purchase",
                user_id=user_id,
                session_id="s",
                arrived_at=at(days=day),
            )
        ] * count

    feed(
        lambda stream: users.emit_vip_alerts(
            stream, lake.silver("buyers"), lake.gold("alerts")
        ),
        [
            *make_purchases(1, 2),
            make_event(0, "purchase"),
            *make_purchases(1, 4, user_id=2),
        ],
        [
            *make_purchases(2, 1),
            *make_purchases(3, 2),
            *make_purchases(4, 1),
            *make_purchases(2, 1, user_id=2),
            *make_purchases(2, 3, user_id=3),
        ],
    )
    alerts = to_multiset(table_scan(lake.gold("alerts")))
    assert alerts == {
        (1, at(days=1), at(days=3), 5): 1,
        (2, at(days=1), at(days=1), 4): 1,
    }


def test_deduplicates_across_batches_and_keeps_near_duplicates(feed, table):
    first_batch = [
        make_event(0),
        make_event(0),
        make_event(None),
        make_event(0, user_id=None),
    ]
    duplicates = [row | {"arrived_at": at(days=400)} for row in first_batch]
    feed(
        lambda stream: routing.deduplicate_events(stream, table),
        first_batch,
        [*duplicates, make_event(0, "View")],
    )
    assert to_multiset(table_scan(table), "timestamp", "action") == {
        (at(), "view"): 1,
        (None, "view"): 1,
        (at(), "View"): 1,
    }


def test_events_are_partitioned_by_arrival_delay(feed, table):
    batches = [
        [make_event(0), make_event(-60), make_event(-60.01)],
        [make_event(0.01), make_event(None), make_event(-3000)],
    ]
    feed(
        lambda stream: routing.route_by_delay(stream, table),
        *batches,
        simulate_crash=False,
    )
    report = collect_by_key(
        routing.delay_report(table_scan(table)),
        "route",
        "events",
        "max_delay_seconds",
        "event_dates",
    )
    assert report == {
        "on_time": (2, 3600, 2),
        "late": (2, 180_000, 2),
        "future": (1, -1, 1),
        "undated": (1, None, 0),
    }
    assert {
        directory.name for directory in Path(table.path).glob("stream/route=*")
    } == {f"route={route}" for route in report}


def test_purchase_matches_late_arriving_cart_events(feed, lake):
    cart = "add_to_cart"
    feed(
        lambda stream: carts.match_carts_to_purchases(
            stream, lake.silver("steps"), lake.gold("matches")
        ),
        [
            make_event(10, "purchase"),
            make_event(10, cart),
            make_event(10, cart, product_id=2),
        ],
        [
            make_event(-50, cart),
            make_event(-50.01, cart),
            make_event(11, cart),
            make_event(10, "purchase"),
            make_event(9.975, cart),
        ],
    )
    wait_seconds = collect_by_key(
        table_scan(lake.gold("matches")), "cart_at", "wait_seconds"
    )
    assert wait_seconds == {
        at(minutes=10): 0,
        at(minutes=-50): 3600,
        at(minutes=9.975): 1,
    }


def test_stale_inventory_record_does_not_overwrite_newer_record(feed, table):
    def make_record(warehouse_id, day, quantity):
        timestamps = {"updated_at": at(days=day), "arrived_at": at(days=9 - day)}
        return {
            "product_id": 1,
            "warehouse_id": warehouse_id,
            "quantity": quantity,
            "reorder_level": 5,
        } | timestamps

    batches = [
        [make_record(1, 2, 5), make_record(2, 1, 9), make_record(3, 1, 6)],
        [make_record(1, 1, 50), make_record(2, 2, None)],
    ]
    feed(
        lambda stream: stock.track_stock_levels(stream, table),
        *batches,
        table_name="inventory",
    )
    levels = collect_by_key(
        stock.stock_levels(table_scan(table)), "warehouse_id", "quantity", "is_low"
    )
    assert levels == {1: (5, True), 2: (None, None), 3: (6, False)}
