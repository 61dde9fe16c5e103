"""End-to-end CLI tests, from event file ingestion to reports."""

import pytest

from shoplake.cli import main
from shoplake.sources.csv_files import csv_export
from shoplake.sources.lake import (
    Lake,
    MissingTableError,
    overwrite_evolving,
    table_scan,
)
from shoplake.sources.raw import read_table
from tests.support import at, to_multiset, data_dir, make_raw_table

NUM_EVENTS = 2000


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    events_dir = str(tmp_path_factory.mktemp("events"))
    (product_id,) = (
        read_table(spark, data_dir("sf0.001"), "products")
        .groupBy()
        .min("product_id")
        .first()
    )
    rows = [
        {
            "timestamp": at(seconds=n),
            "user_id": n % 50,
            "product_id": product_id,
            "channel_id": n % 4,
        }
        | {
            "session_id": f"visit {n}",
            "action": ("view", "add_to_cart", "purchase")[n % 3],
        }
        for n in range(NUM_EVENTS)
    ]
    csv_export(make_raw_table(spark, "clickstream", rows), events_dir)
    return events_dir


@pytest.fixture(scope="module")
def daily_lake(spark, events, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    main(
        [
            "daily",
            "--lake",
            lake.root,
            "--events",
            events,
            "--exports",
            data_dir("sf0.001"),
        ]
    )
    return lake


def test_pipeline_steps_run_individually(events, lake, capsys):
    main(["load-tables", "--lake", lake.root, "--exports", data_dir("sf0.001")])
    main(["load-events", "--lake", lake.root, "--events", events])
    main(["silver", "--lake", lake.root, "--current-only"])
    main(["reports", "--lake", lake.root])
    main(["publish", "--lake", lake.root, "--as-of", "2026-07-01"])
    stdout = capsys.readouterr().out
    assert all(
        column in stdout
        for column in ("cvr_pct", "segment", "avg_profit", "dsi", "first_touch")
    )
    orders = table_scan(lake.silver("shop_orders"))
    assert orders.count() == orders.select("order_id").distinct().count()
    assert table_scan(lake.gold("rfm_segmentation")).count() > 0


def test_reports_fail_without_silver_tables(lake):
    with pytest.raises(MissingTableError):
        main(["reports", "--lake", lake.root])


@pytest.mark.parametrize("name", ["session_summary", "silver_clickstream"])
def test_query_reads_bronze_layer(daily_lake, name):
    main(
        [
            "query",
            name,
            "--data",
            f"{daily_lake.root}/bronze",
            "--lake",
            daily_lake.root,
        ]
    )
    assert table_scan(daily_lake.gold(name)).count() == NUM_EVENTS


@pytest.mark.parametrize(
    ("job", "layer", "table"),
    [
        ("conversion", "gold", "hourly_conversion"),
        ("trending", "gold", "product_views"),
        ("dedup", "silver", "distinct_events"),
        ("routing", "silver", "routed_events"),
        ("sessions", "silver", "user_sessions"),
        ("touches", "gold", "user_touches"),
        ("vip", "gold", "vip_alerts"),
        ("carts", "gold", "cart_matches"),
    ],
)
def test_streaming_job_populates_target_table(daily_lake, events, job, layer, table):
    main(["stream", job, "--lake", daily_lake.root, "--events", events])
    assert table_scan(daily_lake.table(layer, table)).count() > 0


def test_csv_quarantine_reports_invalid_lines_in_landing_files(lake, tmp_path):
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "input").mkdir(parents=True)
    # The invalid user ID is synthetic test data.
    (landing_dir / "input" / "a+ b.csv").write_text("timestamp,user_id\n,1\n,guest\n")
    main(["load-lines", str(landing_dir), "--lake", lake.root])
    main(
        [
            "query",
            "csv_quarantine",
            "--data",
            f"{lake.root}/bronze",
            "--lake",
            lake.root,
        ]
    )
    assert to_multiset(table_scan(lake.gold("csv_quarantine"))) == {
        ("input/a+ b.csv", 3, "user_id", ",guest"): 1
    }


def test_maintain_lists_unused_folders_after_overwrite(spark, lake, capsys):
    for _ in range(2):
        overwrite_evolving(spark.range(1), lake.gold("report"))
    main(["maintain", "gold", "report", "--lake", lake.root])
    assert (
        capsys.readouterr().out.splitlines()
        == lake.gold("report").unused_folders()
        != []
    )


def test_list_queries_prints_descriptions(spark, capsys):
    main(["list-queries"])
    assert "Purchases per 100 views" in capsys.readouterr().out


def test_load_events_reads_multiline_values_with_export_dialect(spark, lake, tmp_path):
    csv_export(
        make_raw_table(spark, "clickstream", [{"user_id": 1, "url": "/a\nb"}]),
        str(tmp_path / "input"),
    )
    main(
        [
            "load-events",
            "--lake",
            lake.root,
            "--events",
            str(tmp_path / "input"),
            "--dialect",
            "export",
        ]
    )
    assert to_multiset(table_scan(lake.bronze("clickstream")), "user_id", "url") == {
        (1, "/a\nb"): 1
    }


def test_export_writes_table_as_parquet(spark, lake, tmp_path):
    overwrite_evolving(spark.range(3), lake.gold("report"))
    main(["export", "gold", "report", str(tmp_path / "out"), "--lake", lake.root])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_load_events_resumes_after_user_erasure(spark, lake, tmp_path, capsys):
    def load_user_events(*user_ids):
        csv_export(
            make_raw_table(
                spark, "clickstream", [{"user_id": user_id} for user_id in user_ids]
            ),
            str(tmp_path / "input"),
        )
        main(["load-events", "--lake", lake.root, "--events", str(tmp_path / "input")])

    overwrite_evolving(
        make_raw_table(spark, "shop_users", [{"user_id": 1}]), lake.bronze("shop_users")
    )
    overwrite_evolving(
        make_raw_table(spark, "shop_orders", []), lake.bronze("shop_orders")
    )
    load_user_events(1, 2)
    main(["erase", "2026-04-01", "--lake", lake.root])
    assert capsys.readouterr().out.splitlines() == [
        f"{lake.root}/bronze/clickstream/stream"
    ]
    load_user_events(3)
    assert to_multiset(table_scan(lake.bronze("clickstream")), "user_id") == {
        (2,): 1,
        (3,): 1,
    }
